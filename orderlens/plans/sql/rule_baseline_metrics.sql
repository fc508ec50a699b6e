WITH labels AS (SELECT review_id, normalized_reason, primary_category, CASE WHEN trim(split_part(trim(manual_category), ' | ', 1)) = 'Kusur / Görünüm' THEN 'Görünüm / Beğeni' ELSE trim(split_part(trim(manual_category), ' | ', 1)) END AS label FROM review_queue_labeled WHERE coalesce(trim(manual_category), '') <> ''), train AS (SELECT * FROM labels WHERE label <> '' AND coalesce(trim(normalized_reason), '') <> ''), cls AS (SELECT label AS cls, count(*) AS support, count(*) FILTER (WHERE primary_category = label) AS tp FROM train GROUP BY 1), pred AS (SELECT primary_category AS cls, count(*) AS pn FROM train GROUP BY 1), per AS (SELECT c.cls, support, tp, coalesce(p.pn, 0) AS pn FROM cls c LEFT JOIN pred p USING (cls)), f AS (SELECT *, coalesce(tp / nullif(pn, 0), 0) AS pr, tp / support AS rc FROM per), g AS (SELECT *, coalesce(2 * pr * rc / nullif(pr + rc, 0), 0) AS f1 FROM f) SELECT CAST(sum(support) AS BIGINT) AS row_count, sum(tp) / sum(support) AS accuracy, avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1 FROM g
