WITH words AS (
    SELECT seq, arrived_at, unnest(parts) AS word, generate_subscripts(parts, 1)::INTEGER - 1 AS word_pos
    FROM (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS parts FROM text_lines)
    WHERE NOT regexp_full_match(line, ' +')
)
SELECT time_bucket(INTERVAL '5 seconds', arrived_at::TIMESTAMP) AS window_start, word, count(*) AS word_cnt
FROM words
GROUP BY ALL
