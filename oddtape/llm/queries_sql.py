"""Brute-force (all-pairs) DuckDB reference SQL for the two similarity queries."""

# Must follow the `items` (id) and `links` (one, other) CTEs, with each link in both directions.
_COMPONENTS_CTE = """
reach (id, root) AS (
    SELECT id, id FROM items
    UNION
    SELECT other, root FROM reach JOIN links ON one = id WHERE root < other
),
grouped AS (
    SELECT id, min(root) AS root, (SELECT count(*) FROM links WHERE one = id) AS n_links
    FROM reach GROUP BY id
)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE items AS (
    SELECT doc_id AS id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT id, unnest(members) AS shingle, len(members) AS size
    FROM (
        SELECT id, list_distinct([
            array_to_string(words[place:place + 4], ' ')
            FOR place IN range(1, greatest(len(words) - 4, 1) + 1)
        ]) AS members
        FROM items WHERE len(words) > 0
    )
),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, root AS class_id, n_links, id = root AS kept FROM grouped
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE items AS (
    SELECT vec_id AS id, label, [coalesce(x, 'nan') FOR x IN embedding::DOUBLE[]] AS vector
    FROM embeddings
),
usable AS (
    SELECT *, sqrt(list_sum([x * x FOR x IN vector])) AS norm
    FROM items WHERE isfinite(norm) AND norm > 0
),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id != b.id AND list_dot_product(a.vector, b.vector) / (a.norm * b.norm) >= 0.98
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, root AS component_id, id = root AS kept FROM grouped
"""
