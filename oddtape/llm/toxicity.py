"""Toxicity scoring with a weighted lexicon.

Each text is normalized and searched for all terms and exception phrases in one pass with an
Aho-Corasick automaton. The weights of the matches outside exception phrases are summed and divided
by the text's length. The lexicon can be written by hand or learned from labelled documents.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.llm.batches import Batches, rebatch_by_size, to_numpy
from oddtape.llm.corpus import select_labelled_texts, select_texts, sanitize_text
from oddtape.llm.folding import TextNormalizer

_STEM_WILDCARD = "*"
_STEM_LENGTHS = range(4, 9)
# A stem is superseded by a longer one that has at least this fraction of its support.
_NEARLY_ALL = 0.8
_LEVELS_PER_DOUBLING = 8
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases and scoring parameters.

    `weights` maps words, phrases and stems of longer words (`"insult*"`) to weights. Matches
    inside one of the `exceptions` are ignored. A text with `threshold` weight per word scores 0.5.
    `padding_words` is added to every word count as smoothing, so that a single ambiguous word does
    not flag a short text as toxic.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.005
    padding_words: int = 100


@dataclass(frozen=True)
class LexiconSettings:
    """Hyperparameters for learning a lexicon.

    A term needs at least `min_support` distinct toxic contexts and a weight of `min_weight`. Its
    evidence (support times weight) must also reach `min_share` of the top term's in some toxic
    document; otherwise it is redundant. `max_entries` caps the number of terms and the number of
    exceptions separately, keeping those with the highest support.
    """

    min_support: int = 3
    min_weight: float = 0.3
    min_share: float = 0.25
    max_entries: int = 100_000


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, `n_matches`, `density` (weight per word) and a `score` from 0 to 1.

    Among matches that start at the same word, only the highest weight counts. Null or empty texts
    score 0, and long texts are not truncated. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    return _compute_densities(select_texts(docs), lexicon).withColumn(
        "score", _density_to_score(F.col("density"), lexicon)
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Remove the rows that score 0.5 or more, in one scan and without a shuffle.

    Rows are scored independently, including duplicates and rows with a null id. Rows with null or
    empty text are kept, and all columns are preserved.
    """

    @F.arrow_udf("boolean")
    def is_clean(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _compute_batch_densities(
            lexicon, (pa.record_batch({"text": texts}) for texts in text_batches)
        ):
            yield pa.array(_density_to_score(to_numpy(batch["density"]), lexicon) < 0.5)

    return docs.filter(is_clean(sanitize_text()))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, settings: LexiconSettings = LexiconSettings()
) -> Lexicon:
    """Learn terms, exceptions and threshold from all documents in `labels` (`doc_id`, `label`).

    Words and stems associated with toxic documents become candidates, which are then scored by the
    number of distinct words that precede them. Duplicates of a toxic document add no new contexts,
    so they do not make its benign words look toxic. Without toxic labels the lexicon is empty.
    """
    labelled = select_labelled_texts(docs, labels)
    candidate_lexicon = Lexicon(
        dict.fromkeys(_select_candidate_terms(labelled, settings), 1.0)
    )
    occurrences = materialize(
        labelled.mapInArrow(
            partial(_find_term_occurrences, candidate_lexicon),
            "doc_id long, label boolean, term string, before string, word string, after string",
        )
    )
    benign_phrases = _find_benign_phrases(occurrences, settings)
    is_exception = _matches_any_phrase(set().union(*benign_phrases.values()))
    weights = _fit_term_weights(occurrences.filter(~is_exception), settings)
    exceptions = {phrase for term in weights for phrase in benign_phrases.get(term, ())}
    lexicon = Lexicon(weights, tuple(sorted(exceptions)))
    return replace(lexicon, threshold=_find_best_threshold(labelled, lexicon))


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon's terms and exception phrases."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        entries = [(term, term) for term in lexicon.weights]
        entries += [(phrase, None) for phrase in lexicon.exceptions]
        keys = {
            self._key(pattern): term for pattern, term in entries if self.fold(pattern)
        }
        # "1" is normalized to "i", but it is also used as a substitute for "l".
        variants = {key.replace("l", "i"): term for key, term in keys.items()}
        for key, term in (variants | keys).items():
            self._automaton.add_word(key, (len(key), term))
        self._automaton.make_automaton()

    def _key(self, pattern: str) -> str:
        return " ".join(["", *self.fold(pattern)]) + (
            "" if pattern.endswith(_STEM_WILDCARD) else " "
        )

    def search(self, words: list[str]) -> Iterator[tuple[int, str]]:
        """Yield the starting word index and the term of each match outside an exception phrase."""
        text = f" {' '.join(words)} "
        raw_matches = self._automaton.iter(text) if len(self._automaton) else ()
        matches = [
            (end + 1 - length, term is not None, end, term)
            for end, (length, term) in raw_matches
            if not text.startswith(" ", end + 1)
        ]
        word_index = prev_start = exception_end = 0
        for start, is_term, end, term in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                word_index = word_index + text.count(" ", prev_start, start)
                prev_start = start
                yield word_index, term


def _density_to_score(
    density: Column | np.ndarray, lexicon: Lexicon
) -> Column | np.ndarray:
    return density / (density + lexicon.threshold)


def _compute_densities(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    schema = f"{docs.drop('text').schema.toDDL()}, n_matches long, density double"
    return docs.mapInArrow(partial(_compute_batch_densities, lexicon), schema)


def _compute_batch_densities(lexicon: Lexicon, batches: Batches) -> Batches:
    matcher = LexiconMatcher(lexicon)
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        match_counts, densities = [], []
        for words in map(matcher.fold, batch["text"].to_pylist()):
            max_weights: dict[int, float] = {}
            for word_index, term in matcher.search(words):
                max_weights[word_index] = max(
                    max_weights.get(word_index, 0.0), lexicon.weights[term]
                )
            match_counts.append(len(max_weights))
            densities.append(
                sum(max_weights.values()) / (len(words) + lexicon.padding_words or 1)
            )
        yield (
            batch.drop_columns("text")
            .append_column("n_matches", pa.array(match_counts, pa.int64()))
            .append_column("density", pa.array(densities, pa.float64()))
        )


def _count_words(batches: Batches) -> Batches:
    normalize = TextNormalizer()
    for batch in rebatch_by_size(batches, "text", 2 * _BATCH_BYTES):
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = set(normalize(text))
            doc_freq.update(words)
            if label:
                toxic_doc_freq.update(words)
        yield pa.record_batch(
            {
                "word": pa.array(doc_freq.keys(), pa.string()),
                "seen": pa.array(doc_freq.values(), pa.int64()),
                "toxic": pa.array(
                    [toxic_doc_freq.get(word, 0) for word in doc_freq], pa.int64()
                ),
            }
        )


def _compute_term_weights(word_counts: DataFrame, deviations: int) -> DataFrame:
    """Compute each `term`'s toxic `support` and `weight` from its words' `seen` and `toxic` counts.

    The weight is the lower bound of the Wilson score interval for the toxic proportion. A stem's
    most toxic word is excluded, so that "pathetic" does not mark all of "path*" as toxic.
    """
    top_word_expr = f"IF(endswith(term, '{_STEM_WILDCARD}'), max(struct(toxic, seen)), NULL) AS best"
    half_z_squared = deviations**2 / 2
    margin_expr = f"{deviations} * sqrt(hits * (1 - hits / greatest(tries, 1)) + {half_z_squared / 2}D)"
    weight_expr = f"(hits + {half_z_squared}D - {margin_expr}) / (tries + {deviations**2}) AS weight"
    return (
        aggregate_by(
            word_counts,
            ["term"],
            "sum(toxic) AS support",
            "sum(seen) AS seen",
            top_word_expr,
        )
        .withColumn("hits", F.expr("support - coalesce(best.toxic, 0)"))
        .withColumn("tries", F.expr("seen - coalesce(best.seen, 0)"))
        .selectExpr("term", "support", weight_expr)
    )


def _select_candidate_terms(
    labelled: DataFrame, settings: LexiconSettings
) -> list[str]:
    """Prefilter terms on cheap document counts, with relaxed thresholds, before context scoring."""
    partial_counts = labelled.mapInArrow(
        _count_words, "word string, seen long, toxic long"
    )
    word_counts = aggregate_by(
        partial_counts, ["word"], "sum(seen) AS seen", "sum(toxic) AS toxic"
    )
    stem_exprs = (
        f"IF(length(word) > {n}, left(word, {n}) || '{_STEM_WILDCARD}', NULL)"
        for n in _STEM_LENGTHS
    )
    terms = word_counts.selectExpr(
        "*", f"explode(array(word, {comma_separated(stem_exprs)})) AS term"
    ).dropna()
    candidates = _compute_term_weights(terms, deviations=1).filter(
        f"support >= {settings.min_support - 1} AND weight >= {settings.min_weight}"
    )
    top_terms = candidates.orderBy(F.desc("support"), "term").limit(
        settings.max_entries
    )
    return top_terms.toArrow()["term"].to_pylist()


def _find_term_occurrences(lexicon: Lexicon, batches: Batches) -> Batches:
    matcher = LexiconMatcher(lexicon)
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        occurrences = set()
        for row_index, words in enumerate(map(matcher.fold, batch["text"].to_pylist())):
            padded = ["", *words, ""]
            occurrences.update(
                (row_index, term, *padded[start : start + 3])
                for start, term in matcher.search(words)
            )
        if occurrences:
            row_indices, *columns = zip(*occurrences)
            doc_labels = batch.select(["doc_id", "label"]).take(list(row_indices))
            names = [*doc_labels.column_names, "term", "before", "word", "after"]
            yield pa.record_batch([*doc_labels.columns, *map(pa.array, columns)], names)


def _phrase_columns() -> list[Column]:
    """Return columns for the matched word and its left and right bigrams."""
    spans = (["word"], ["before", "word"], ["word", "after"])
    return [F.trim(F.concat_ws(" ", *span)) for span in spans]


def _matches_any_phrase(phrases: set[str]) -> Column:
    word_match, left_bigram_match, right_bigram_match = (
        phrase.isin(sorted(phrases)) for phrase in _phrase_columns()
    )
    return word_match | left_bigram_match | right_bigram_match


def _find_benign_phrases(
    occurrences: DataFrame, settings: LexiconSettings
) -> dict[str, set[str]]:
    """Map each term to its phrases found in at least `min_support` clean and no toxic contexts.

    A phrase must account for at least a quarter of the term's clean contexts, so that the most
    frequent neighbours of an ordinary word are not mistaken for idioms.
    """
    contexts = occurrences.drop("doc_id").distinct()
    clean_counts = (
        contexts.filter("NOT label").groupBy("term").agg(F.count("*").alias("clean"))
    )
    benign_phrases = (
        contexts.select(
            "term", "label", F.explode(F.array_distinct(F.array(_phrase_columns())))
        )
        .groupBy("term", F.col("col").alias("phrase"))
        .agg(F.count("*").alias("support"), F.bool_or("label").alias("toxic"))
        .filter(f"NOT toxic AND support >= {settings.min_support}")
        .join(clean_counts, "term")
        .filter("4 * support >= clean")
    )
    top_phrases = benign_phrases.orderBy(F.desc("support"), "term", "phrase").limit(
        settings.max_entries
    )
    phrases_by_term: dict[str, set[str]] = {}
    for row in top_phrases.toArrow().to_pylist():
        phrases_by_term.setdefault(row["term"], set()).add(row["phrase"])
    return phrases_by_term


def _fit_term_weights(
    occurrences: DataFrame, settings: LexiconSettings
) -> dict[str, float]:
    contexts = occurrences.select("term", "word", "before", "label").distinct()
    word_counts = aggregate_by(
        contexts, ["term", "word"], "count(1) AS seen", "count_if(label) AS toxic"
    )
    eligible_terms = _compute_term_weights(word_counts, deviations=2).filter(
        f"support >= {settings.min_support} AND weight >= {settings.min_weight}"
    )
    # The number of candidate terms bounds both this broadcast and the terms collected per document.
    toxic_documents = aggregate_by(
        occurrences.filter("label").join(F.broadcast(eligible_terms), "term"),
        ["doc_id"],
        "max(support * weight) AS best",
        "collect_set(struct(term, support, weight)) AS terms",
    )
    selected_terms = (
        toxic_documents.select("best", F.inline("terms"))
        .filter(f"support * weight >= {settings.min_share} * best")
        .drop("best")
        .distinct()
    )
    term_stats = {
        row["term"]: row for row in selected_terms.toArrow().sort_by("term").to_pylist()
    }
    redundant_stems = set(_find_redundant_stems(term_stats))
    return {
        term: row["weight"]
        for term, row in term_stats.items()
        if term not in redundant_stems
    }


def _find_redundant_stems(term_stats: Mapping[str, dict]) -> Iterator[str]:
    """Yield stems superseded by a longer one: given "insult*", "insu*" only adds "insurance"."""
    for term, longer in term_stats.items():
        prefix_lengths = (
            range(min(_STEM_LENGTHS), len(term) - 1)
            if term.endswith(_STEM_WILDCARD)
            else ()
        )
        for shorter in filter(
            None,
            (
                term_stats.get(term[:length] + _STEM_WILDCARD)
                for length in prefix_lengths
            ),
        ):
            has_sufficient_weight = longer["weight"] >= shorter["weight"]
            if (
                has_sufficient_weight
                and longer["support"] >= _NEARLY_ALL * shorter["support"]
            ):
                yield shorter["term"]


def _find_best_threshold(labelled: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint between adjacent density bins that minimizes misclassified documents."""
    bins_per_doubling = _LEVELS_PER_DOUBLING
    density_bin = F.expr(
        f"coalesce(power(2, round(log2(density) * {bins_per_doubling}) / {bins_per_doubling}), 0)"
    )
    histogram = (
        _compute_densities(labelled.select("text", "label"), lexicon)
        .groupBy(density_bin.alias("density"))
        .agg(F.expr("sum(IF(label, 1, -1)) AS surplus"))
        .toArrow()
        .sort_by("density")
    )
    if len(histogram) < 2:
        return lexicon.threshold
    last_clean_bin = np.argmin(np.cumsum(to_numpy(histogram["surplus"]))[:-1])
    return float(
        to_numpy(histogram["density"])[last_clean_bin : last_clean_bin + 2].mean()
    )
