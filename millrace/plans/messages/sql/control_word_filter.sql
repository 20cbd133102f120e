WITH words AS (
    SELECT seq, arrived_at, unnest(parts) AS word, generate_subscripts(parts, 1)::INTEGER - 1 AS word_pos
    FROM (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS parts FROM text_lines)
    WHERE NOT regexp_full_match(line, ' +')
)
SELECT seq, word_pos, word
FROM words w
WHERE NOT EXISTS (SELECT 1 FROM control_words c WHERE c.word = w.word AND c.seq < w.seq)
