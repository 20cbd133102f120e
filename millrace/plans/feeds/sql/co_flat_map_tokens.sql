WITH words AS (
    SELECT seq, arrived_at, unnest(parts) AS word, generate_subscripts(parts, 1)::INTEGER - 1 AS word_pos
    FROM (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS parts FROM text_lines)
    WHERE NOT regexp_full_match(line, ' +')
)
SELECT 'fare' AS feed, seq, 0 AS token_pos, ride_id::VARCHAR AS token FROM taxi_fares
UNION ALL
SELECT 'text', seq, word_pos, word FROM words
