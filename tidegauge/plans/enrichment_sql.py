"""DuckDB SQL equivalents of the enrichment queries when run against the fake chat service."""


def _clean_text_sql(text: str) -> str:
    return f"replace(replace({text}, ' ', ''), chr(10), '')"


PROMPT_ENRICHMENT_JOB = f"""
SELECT prompt_id, source, {_clean_text_sql("said")} AS response, status, attempts
FROM (
    SELECT prompt_id, input_dimension AS source, length(input_dimension) % 10 AS digit,
           CASE WHEN digit = 0 THEN 'error' WHEN digit = 2 OR digit IS NULL THEN 'failed' ELSE 'ok' END AS status,
           CASE WHEN digit IN (0, 1) THEN 3 ELSE 1 END AS attempts,
           CASE status WHEN 'ok' THEN 'Re: ' || source WHEN 'error' THEN 'None'
                ELSE 'query failed. input = ' || coalesce(source, 'None') END AS said
    FROM prompt_inputs
)
"""

ENRICHMENT_DISTINCT_PROMPTS = f"""
SELECT prompt_id, min(prompt_id) OVER (PARTITION BY source) AS asked_id, response, status,
       CASE WHEN prompt_id = asked_id THEN attempts ELSE 0 END AS calls
FROM ({PROMPT_ENRICHMENT_JOB})
"""

_REPLIES = """(
    SELECT *, CASE WHEN http_status = 200 AND json_type(parsed, '$.choices[0].message.content') = 'VARCHAR'
                   THEN json_extract_string(parsed, '$.choices[0].message.content') END AS content
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM reply_log))"""

REPLY_CONTENT_EXTRACTION = f"""
SELECT reply_id, prompt_id,
       CASE WHEN http_status IS NULL THEN 'raised' WHEN http_status <> 200 THEN 'refused'
            WHEN content IS NULL THEN 'malformed' ELSE 'ok' END AS outcome,
       content, {_clean_text_sql("content")} AS response
FROM {_REPLIES}
"""

ENRICHMENT_RESUME_FROM_LOG = f"""
SELECT prompt_id, source, coalesce({_clean_text_sql("logged")}, response) AS response,
       CASE WHEN logged IS NULL THEN status ELSE 'ok' END AS status,
       CASE WHEN logged IS NULL THEN 'call' ELSE 'log' END AS origin
FROM ({PROMPT_ENRICHMENT_JOB})
LEFT JOIN (
    SELECT prompt_id, first(content ORDER BY received_at, reply_id) AS logged
    FROM {_REPLIES} WHERE content IS NOT NULL GROUP BY prompt_id
) USING (prompt_id)
"""

ENRICHMENT_PROGRESS_REPORT = f"""
SELECT queue_day, state, count(*) AS prompt_count, sum(calls)::BIGINT AS call_count,
       sum(retries)::BIGINT AS retry_count
FROM (
    SELECT queued_at::DATE AS queue_day, count(reply_id) AS calls, count(*) FILTER (attempt > 1) AS retries,
           CASE WHEN count(content) > 0 THEN 'ok' WHEN count(*) FILTER (http_status <> 200) > 0 THEN 'failed'
                WHEN calls > 0 THEN 'error' ELSE 'pending' END AS state
    FROM prompt_inputs LEFT JOIN {_REPLIES} USING (prompt_id) GROUP BY prompt_id, queued_at
) GROUP BY ALL
"""
