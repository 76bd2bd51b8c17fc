"""DuckDB SQL stating what the document loading, chunking and vector search jobs return."""

# Unicode white space as a character class (the characters with the White_Space property).
_WS = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
       "\\x{202F}\\x{205F}\\x{3000}]+")

DOCUMENTS_CTE = """
docs AS (
  SELECT path, list_filter(string_split(decode(content), chr(12)), lambda p: length(p) > 0) AS pages
  FROM policy_files WHERE suffix(path, '.txt')
),
documents AS (
  SELECT path, coalesce(array_to_string(list_transform(pages, lambda p: p || chr(10)), ''), '') AS text,
         CAST(len(pages) AS INTEGER) AS n_pages
  FROM docs
)"""

LOAD_POLICY_DOCUMENTS_SQL = f"WITH {DOCUMENTS_CTE} SELECT * FROM documents"

CHUNK_POLICY_WORDS_SQL = f"""WITH {DOCUMENTS_CTE},
words AS (
  SELECT path, list_filter(regexp_split_to_array(text, '{_WS}'), lambda w: length(w) > 0) AS w FROM documents
),
chunks AS (SELECT path, w, unnest(range(0, len(w), 100)) AS s FROM words WHERE len(w) > 0)
SELECT path, CAST(s / 100 AS INTEGER) AS chunk_id, array_to_string(w[s + 1: s + 100], ' ') AS text,
       CAST(len(w[s + 1: s + 100]) AS INTEGER) AS n_words
FROM chunks"""

CHUNK_POLICY_CHARS_SQL = f"""WITH {DOCUMENTS_CTE},
starts AS (SELECT path, text, unnest(range(0, length(text), 800)) AS s FROM documents WHERE length(text) > 0)
SELECT path, CAST(s / 800 AS INTEGER) AS chunk_id, CAST(s AS INTEGER) AS start, substring(text, s + 1, 1000) AS text
FROM starts"""

NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) > 0
),
n AS (SELECT vec_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS nrm FROM v),
ok AS (SELECT * FROM n WHERE nrm > 0),
pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id, list_dot_product(a.e, b.e) / (a.nrm * b.nrm) AS similarity
  FROM ok a JOIN ok b ON a.vec_id <> b.vec_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbour_id) AS rank FROM pairs
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity FROM ranked WHERE rank <= 3"""
