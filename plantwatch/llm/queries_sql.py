"""DuckDB SQL for the model-independent columns of `llm.queries`."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')".format
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_COMPONENTS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 3], ' ')
            FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM (SELECT doc_id, {_WORDS(_LOWERED)} AS words FROM documents) WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
        min(other) AS component_id,
        (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
    FROM reached r GROUP BY doc_id
"""

QUALITY_COUNTS = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS("text")} AS words,
            [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split),
    runs AS (
        SELECT doc_id, n, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY n)),
    repeated AS (
        FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest([n, n + 1, n + 2]) FROM repeated)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM covered c WHERE c.doc_id = split.doc_id) AS n_repeat_words
    FROM split
"""

EXACT_NEIGHBOURS = """
    SELECT q.vec_id AS query_id, e.vec_id,
        list_dot_product(q.embedding::DOUBLE[], e.embedding::DOUBLE[]) AS score
    FROM embeddings q JOIN embeddings e ON q.vec_id <> e.vec_id WHERE q.vec_id % 20 = 0
    QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, e.vec_id) <= 20
"""
