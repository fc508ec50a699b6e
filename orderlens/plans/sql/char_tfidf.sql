WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS d, review_id, normalized_reason AS t FROM review_queue_labeled WHERE coalesce(trim(normalized_reason), '') <> ''), sq AS (SELECT d, review_id, regexp_replace(t, '\s+', ' ', 'g') AS s FROM docs), terms AS (SELECT d, review_id, substr(s, i, n) AS term FROM sq, (VALUES (3), (4), (5)) g(n), LATERAL range(1, length(s) - n + 2) r(i) WHERE length(s) >= n), tf AS (SELECT d, review_id, term, count(*) AS c FROM terms GROUP BY 1, 2, 3), df AS (SELECT term, count(*) AS n FROM tf GROUP BY 1), wt AS (SELECT tf.d, tf.review_id, tf.term, (1 + ln(c)) * (ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + df.n)) + 1) AS w FROM tf JOIN df USING (term)) SELECT review_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY d)) AS weight FROM wt
