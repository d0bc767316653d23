"""DuckDB SQL reference queries for :mod:`roughselect.jobs.vocabulary`."""

SELECT_VOCABULARY = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, lang, regexp_extract_all(text, '\p{L}+') AS words
    FROM documents WHERE lang IS NOT NULL),
present AS (SELECT DISTINCT * FROM (SELECT doc, lang, unnest(words) AS word FROM docs)),
vocabulary AS (SELECT word, count(*) AS n_docs FROM present GROUP BY word),
shuffles AS (
    SELECT t, word,
           (row_number() OVER (PARTITION BY t
                               ORDER BY md5(concat_ws(':', 42, t, word))) - 1) // 4 AS b
    FROM vocabulary, range(10) AS iterations(t)),
blocks AS (
    SELECT t, b, list(word ORDER BY word) AS members
    FROM shuffles GROUP BY t, b HAVING count(*) = 4),
sets AS MATERIALIZED (
    SELECT t, b, mask, [w FOR w, i IN members IF (mask >> (i - 1)) & 1 = 1] AS subset
    FROM blocks, range(1, 15) AS masks(mask)),
holders AS MATERIALIZED (
    SELECT t, b, mask, doc, lang, sum(1 << i) AS held
    FROM (SELECT t, b, mask, unnest(subset) AS word, generate_subscripts(subset, 1) AS i FROM sets)
    JOIN present USING (word) GROUP BY ALL),
shares AS (
    SELECT t, b, mask, held, lang, sum(n) AS n
    FROM (SELECT t, b, mask, held, lang, 1 AS n FROM holders
          UNION ALL SELECT t, b, mask, 0, lang, -1 FROM holders
          UNION ALL SELECT t, b, mask, 0, lang, n
                    FROM sets, (SELECT lang, count(*) AS n FROM docs GROUP BY lang))
    GROUP BY ALL),
classes AS (
    SELECT t, b, mask, held, sum(n) * (count(*) = 1)::INTEGER AS certain
    FROM shares WHERE n > 0 GROUP BY t, b, mask, held),
scores AS (SELECT t, b, mask, sum(certain) AS pos_count FROM classes GROUP BY ALL),
picks AS (
    SELECT subset FROM sets JOIN scores USING (t, b, mask)
    QUALIFY row_number() OVER (
        PARTITION BY t, b
        ORDER BY pos_count DESC, len(subset),
                 md5(concat_ws(':', 42, t, b, array_to_string(subset, ',')))) = 1)
SELECT word, n_docs, count(vote)::INTEGER AS votes, count(vote) = 10 AS selected
FROM vocabulary LEFT JOIN (SELECT unnest(subset) AS word, 1 AS vote FROM picks) USING (word)
GROUP BY word, n_docs
"""
