WITH folded AS MATERIALIZED (SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(lower(strip_accents(translate(replace(coalesce(iade_nedeni_raw, ''), '_x000D_', ' '), 'ıİ', 'iI'))), 'ß', 'ss'), '(?i)\btr(?:[\s-]*\d){24}\b', ' ', 'g'), '\b\S+@\S+\b', ' ', 'g'), '\+?\d[\d\s().-]{8,}\d', ' ', 'g'), '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')) AS normalized_reason, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(lower(strip_accents(translate(replace(coalesce(urun_adi_raw, ''), '_x000D_', ' '), 'ıİ', 'iI'))), 'ß', 'ss'), '(?i)\btr(?:[\s-]*\d){24}\b', ' ', 'g'), '\b\S+@\S+\b', ' ', 'g'), '\+?\d[\d\s().-]{8,}\d', ' ', 'g'), '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')) AS folded_name FROM (SELECT row_number() OVER () AS pos, iade_nedeni AS iade_nedeni_raw, urun_adi AS urun_adi_raw, nullif(trim(replace(CAST(siparis_no AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_no, CASE WHEN regexp_full_match(nullif(trim(replace(CAST(talep_tarihi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(nullif(trim(replace(CAST(talep_tarihi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END AS talep_tarihi FROM return_requests)), matched AS (SELECT f.pos, list(r.category ORDER BY r.priority) FILTER (WHERE r.category IS NOT NULL) AS cats FROM folded f LEFT JOIN category_rules r ON EXISTS (SELECT 1 FROM unnest(r.keywords) k(kw) WHERE regexp_matches(f.normalized_reason, '\b' || kw || '\b')) GROUP BY f.pos), product AS (SELECT f.pos, min_by(p.product_type, p.priority) AS product_type FROM folded f LEFT JOIN product_rules p ON EXISTS (SELECT 1 FROM unnest(p.keywords) k(kw) WHERE contains(f.folded_name, kw)) GROUP BY f.pos), classified AS (SELECT f.*, coalesce(m.cats[1], 'Diğer / Belirsiz') AS primary_category, CASE WHEN coalesce(len(m.cats), 0) > 0 THEN array_to_string(m.cats, ' | ') ELSE 'Diğer / Belirsiz' END AS detected_categories, CASE WHEN coalesce(len(m.cats), 0) = 0 THEN 'düşük' WHEN len(m.cats) > 1 THEN 'orta' ELSE 'yüksek' END AS nlp_confidence, coalesce(p.product_type, 'Diğer') AS product_type FROM folded f JOIN matched m USING (pos) JOIN product p USING (pos)) SELECT coalesce(strftime(talep_tarihi, '%Y-%m'), 'NaT') AS month, primary_category, count(*) AS return_lines FROM classified GROUP BY 1, 2
