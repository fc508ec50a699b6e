WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS d, review_id, normalized_reason AS t FROM review_queue_labeled WHERE coalesce(trim(normalized_reason), '') <> ''), tok AS (SELECT d, review_id, regexp_extract_all(t, '\w\w+') AS toks FROM docs), terms AS (SELECT d, review_id, unnest(toks) AS term FROM tok UNION ALL SELECT d, review_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) FROM tok WHERE len(toks) > 1), tf AS (SELECT d, review_id, term, count(*) AS c FROM terms GROUP BY 1, 2, 3), df AS (SELECT term, count(*) AS n FROM tf GROUP BY 1), wt AS (SELECT tf.d, tf.review_id, tf.term, (1 + ln(c)) * (ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + df.n)) + 1) AS w FROM tf JOIN df USING (term)) SELECT review_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY d)) AS weight FROM wt
