-- The words of each document that lie in a ten-word window of a benchmark item, from every position.
WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL
          SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[at_word:at_word + 9], ' ')
                   FOR at_word IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM worded
    WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM worded WHERE kind = 'document')
), hits AS (
    SELECT id, CAST(item_id AS TEXT) AS item, unnest(range(place, place + width)) AS hit
    FROM (SELECT id, place, width, array_to_string(ahead[1:width], ' ') AS phrase
          FROM passages JOIN (SELECT DISTINCT width FROM windows) ON len(ahead) >= width)
    JOIN windows USING (width, phrase)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE kind = 'document')
LEFT JOIN hits USING (id)
GROUP BY id, n_words
