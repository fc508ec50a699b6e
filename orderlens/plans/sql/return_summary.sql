WITH lines AS MATERIALIZED (SELECT row_number() OVER () AS pos, nullif(trim(replace(CAST(siparis_no AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_no, CASE WHEN regexp_full_match(nullif(trim(replace(CAST(talep_tarihi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(nullif(trim(replace(CAST(talep_tarihi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END AS talep_tarihi, nullif(trim(replace(CAST(iade_nedeni AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS iade_nedeni, nullif(trim(replace(CAST(urun_adi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS urun_adi, nullif(trim(replace(CAST(alt_urun_adi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS alt_urun_adi, CASE WHEN regexp_full_match(nullif(trim(replace(CAST(siparis_edilen_miktar AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?\d+(\.\d+)?') THEN CAST(nullif(trim(replace(CAST(siparis_edilen_miktar AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END AS siparis_edilen_miktar, CASE WHEN regexp_full_match(nullif(trim(replace(CAST(iade_edilecek_miktar AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?\d+(\.\d+)?') THEN CAST(nullif(trim(replace(CAST(iade_edilecek_miktar AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END AS iade_edilecek_miktar FROM return_requests), firsts AS (SELECT siparis_no, iade_nedeni, min(pos) AS p FROM lines WHERE siparis_no IS NOT NULL AND iade_nedeni IS NOT NULL GROUP BY 1, 2), reasons AS (SELECT siparis_no, string_agg(iade_nedeni, ' | ' ORDER BY p) AS return_reason FROM firsts GROUP BY 1), summary AS (SELECT siparis_no, count(*) AS return_line_count, count(iade_nedeni) AS return_reason_row_count, min(talep_tarihi) AS return_request_date, sum(siparis_edilen_miktar) AS return_qty_ordered, sum(iade_edilecek_miktar) AS return_qty_requested FROM lines WHERE siparis_no IS NOT NULL GROUP BY siparis_no) SELECT s.siparis_no, return_line_count, return_reason_row_count, r.return_reason, return_request_date, return_qty_ordered, return_qty_requested FROM summary s LEFT JOIN reasons r USING (siparis_no)
