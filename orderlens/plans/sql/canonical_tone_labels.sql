WITH tones AS (SELECT review_id, normalized_reason, CASE trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(lower(strip_accents(translate(replace(coalesce(manual_sentiment, ''), '_x000D_', ' '), 'ıİ', 'iI'))), 'ß', 'ss'), '(?i)\btr(?:[\s-]*\d){24}\b', ' ', 'g'), '\b\S+@\S+\b', ' ', 'g'), '\+?\d[\d\s().-]{8,}\d', ' ', 'g'), '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')) WHEN 'notr talep' THEN 'Nötr talep' WHEN 'memnuniyetsizlik' THEN 'Memnuniyetsizlik' WHEN 'hayal kirikligi' THEN 'Hayal kırıklığı' WHEN 'sert sikayet' THEN 'Sert şikâyet' WHEN 'belirsiz' THEN 'Belirsiz' END AS sentiment FROM review_queue_labeled WHERE manual_sentiment IS NOT NULL) SELECT review_id, normalized_reason, sentiment, sentiment <> 'Belirsiz' AS is_training FROM tones WHERE sentiment IS NOT NULL
