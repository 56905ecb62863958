"""Small general-purpose word lists. All entries are lowercase."""

# Common given names, mostly English, French, German, Portuguese and Spanish.
GIVEN_NAMES = """
    adam ahmed aisha alex alice amanda amy ana andrea andrew angela anna anthony antonio barbara
    ben betty bob brian camille carlos carmen carol charles charlie chen chloe chris christopher
    claire daniel dave david diego edward elena elizabeth emily emma eric fatima fernando francisco
    gabriel george hannah hans harry helen henry isabel ivan jack jacob jacques james jane janet
    jason javier jean jennifer jessica jim joão john jorge josé joseph joshua juan julia karen kate
    kevin klaus laura li linda lisa louis lucas lucy luis lukas manuel margaret maria marie mary
    matthew michael michelle miguel mike mohammed nancy natalia nicolas olga oliver olivia omar
    pablo patricia paul pedro peter pierre priya rachel rafael raj richard robert ryan sam samuel
    sandra sarah sofia sophie stefan steven susan thomas tim tom ursula wei william wolfgang yuki
""".split()

# Common family names.
FAMILY_NAMES = """
    anderson bernard brown costa davis dubois fernandez fischer garcia gonzalez hernandez jackson
    johnson jones khan kim kumar lee lopez martin martinez meyer miller moore moreau müller nguyen
    oliveira patel pereira perez rodriguez sanchez santos schmidt schneider silva singh smith souza
    taylor thompson wagner wang weber williams wilson zhang
""".split()

# English words that are capitalised only because they begin a sentence or a question.
SENTENCE_OPENERS = """
    a after all also an and answer are as assume at because before both but by calculate can choose
    compute consider contact dear determine did do does during each every explain find for from
    given he hello her hi his how however i if in is it its let my no now of on once or our please
    question she since so solve some suppose thanks that the their then there these they this those
    to today was we were what when where which while who whose why will with write yes you your
""".split()

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, area, volume, mass, time, money and physics. Plurals add an "s" unless listed.
UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile acre hectare milliliter millilitre liter litre cup pint quart gallon milligram
    gram kilogram tonne ounce pound millisecond minute hour day week month year cent dollar euro
    peso rupee yen degree celsius fahrenheit kelvin joule calorie watt kilowatt volt ampere byte
    percent mm cm km ml mg kg mph kph
""".split()

# Words and symbols treated as units only when they follow a number.
UNITS_AFTER_NUMBERS = """
    m ft yd mi l g oz lb lbs ton tons ms s sec second seconds min h hr hrs usd eur gbp kb mb gb kw
""".split()
