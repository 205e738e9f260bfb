"""Reference DuckDB SQL for the corpus queries."""

ALIGNED_LISTS = "(SELECT *, true AS everything FROM token_lists WHERE len(input_ids) = len(attention_mask))"


def token_blocks_sql(table: str, keys: str, order_by: str, length: int) -> str:
    """Build a subquery that unnests each group to one row per token and packs the tokens into full blocks."""
    return f"""(
    SELECT {keys}, place // {length} AS block_no, list(token ORDER BY place) AS input_ids,
           list(mask ORDER BY place) AS attention_mask, list(token ORDER BY place) AS labels
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}, nth) - 1 AS place
        FROM (
            SELECT {keys}, {order_by}, unnest(input_ids) AS token, unnest(attention_mask) AS mask,
                   generate_subscripts(input_ids, 1) AS nth
            FROM {table}
        )
    ) GROUP BY {keys}, block_no HAVING count(*) = {length})"""


TEXT_FOLDER_LINES = """
SELECT folder, file_name, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) - 1 AS line_no, text
FROM corpus_lines
"""

# Concatenate the lines with newlines, which represent the start token, then tokenize with one longest-match regex.
TOKENIZE_LINES = """
WITH lines AS (SELECT *, row_number() OVER (ORDER BY line_id) AS line FROM corpus_lines),
pieces AS (FROM token_pieces WHERE piece <> '' AND NOT contains(piece, chr(10))),
cut AS MATERIALIZED (
    SELECT regexp_extract_all(
        (SELECT string_agg(chr(10) || text, '' ORDER BY line) FROM lines),
        (SELECT concat(string_agg(regexp_escape(piece) || '|', '' ORDER BY length(piece) DESC), '(?s:.)')
         FROM pieces)
    ) AS found
),
tokens AS (
    SELECT *, count(*) FILTER (piece = chr(10)) OVER (ORDER BY place) AS line
    FROM (SELECT unnest(found) AS piece, generate_subscripts(found, 1) AS place FROM cut)
)
SELECT line_id, folder,
       list(CASE WHEN piece = chr(10) THEN 1 ELSE coalesce(token_code, 0) END ORDER BY place) AS input_ids,
       list(1) AS attention_mask
FROM tokens LEFT JOIN pieces USING (piece) JOIN (SELECT line, line_id, folder FROM lines) USING (line)
GROUP BY line_id, folder
"""

CORPUS_BLOCKS_JOB = f"""
WITH batched AS (
    SELECT folder, input_ids, attention_mask,
           row_number() OVER (PARTITION BY folder ORDER BY file_name, line_id) - 1 AS line, line // 1000 AS batch
    FROM ({TOKENIZE_LINES}) JOIN corpus_lines USING (line_id, folder)
)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY batch, b.block_no) - 1 AS block_no,
       input_ids, attention_mask, labels
FROM {token_blocks_sql("batched", "folder, batch", "line", 32)} AS b
"""

TOKEN_OFFSETS = f"""
SELECT seq_id, len(input_ids)::INTEGER AS token_count,
       (sum(token_count) OVER (ORDER BY seq_id) - token_count)::BIGINT AS start_offset,
       CASE WHEN token_count > 0 THEN start_offset // 32 END AS first_block,
       CASE WHEN token_count > 0 THEN (start_offset + token_count - 1) // 32 END AS last_block
FROM {ALIGNED_LISTS}
"""

PACK_BLOCKS_GLOBAL = f"SELECT * EXCLUDE (everything) FROM {token_blocks_sql(ALIGNED_LISTS, 'everything', 'seq_id', 32)}"

PACK_BLOCKS_PER_SHARD = (
    f"SELECT * FROM {token_blocks_sql(ALIGNED_LISTS, 'shard', 'seq_id', 512)}"
)
