WITH labels AS (SELECT review_id, normalized_reason, primary_category, CASE WHEN trim(split_part(trim(manual_category), ' | ', 1)) = 'Kusur / Görünüm' THEN 'Görünüm / Beğeni' ELSE trim(split_part(trim(manual_category), ' | ', 1)) END AS label FROM review_queue_labeled WHERE coalesce(trim(manual_category), '') <> ''), train AS (SELECT * FROM labels WHERE label <> '' AND coalesce(trim(normalized_reason), '') <> '') SELECT review_id, normalized_reason, label FROM labels WHERE label <> ''
