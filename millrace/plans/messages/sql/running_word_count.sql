WITH words AS (
    SELECT seq, arrived_at, unnest(parts) AS word, generate_subscripts(parts, 1)::INTEGER - 1 AS word_pos
    FROM (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS parts FROM text_lines)
    WHERE NOT regexp_full_match(line, ' +')
)
SELECT seq, word_pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, word_pos) AS running_count
FROM words
