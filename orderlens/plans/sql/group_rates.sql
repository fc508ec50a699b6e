WITH exports AS (SELECT 'teslim' AS source_dataset, nullif(trim(replace(CAST(siparis_no AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_no, tarih, fatura_tarihi, nullif(trim(replace(CAST(siparis_sureci AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_sureci, nullif(trim(replace(CAST(doviz_cinsi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS doviz_cinsi, tutar, kdv, gecen_sure_dk, nullif(trim(replace(CAST(hediye_ceki AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS hediye_ceki, nullif(trim(replace(CAST(kampanya AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS kampanya, kargo_toplami, hizmet_bedeli, nullif(trim(replace(CAST(il_teslimat AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS il_teslimat, nullif(trim(replace(CAST(odeme_tipi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS odeme_tipi, nullif(trim(replace(CAST(banka AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS banka, nullif(trim(replace(CAST(platform AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS platform, nullif(trim(replace(CAST(kargo_takip_no AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS kargo_takip_no FROM delivered_orders UNION ALL SELECT 'iptal' AS source_dataset, nullif(trim(replace(CAST(siparis_no AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_no, tarih, fatura_tarihi, nullif(trim(replace(CAST(siparis_sureci AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_sureci, nullif(trim(replace(CAST(doviz_cinsi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS doviz_cinsi, tutar, kdv, gecen_sure_dk, nullif(trim(replace(CAST(hediye_ceki AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS hediye_ceki, nullif(trim(replace(CAST(kampanya AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS kampanya, kargo_toplami, hizmet_bedeli, nullif(trim(replace(CAST(il_teslimat AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS il_teslimat, nullif(trim(replace(CAST(odeme_tipi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS odeme_tipi, nullif(trim(replace(CAST(banka AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS banka, nullif(trim(replace(CAST(platform AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS platform, CAST(NULL AS VARCHAR) AS kargo_takip_no FROM cancelled_orders UNION ALL SELECT 'iade' AS source_dataset, nullif(trim(replace(CAST(siparis_no AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_no, tarih, fatura_tarihi, nullif(trim(replace(CAST(siparis_sureci AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_sureci, nullif(trim(replace(CAST(doviz_cinsi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS doviz_cinsi, tutar, kdv, gecen_sure_dk, nullif(trim(replace(CAST(hediye_ceki AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS hediye_ceki, nullif(trim(replace(CAST(kampanya AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS kampanya, kargo_toplami, hizmet_bedeli, nullif(trim(replace(CAST(il_teslimat AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS il_teslimat, nullif(trim(replace(CAST(odeme_tipi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS odeme_tipi, nullif(trim(replace(CAST(banka AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS banka, nullif(trim(replace(CAST(platform AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS platform, nullif(trim(replace(CAST(kargo_takip_no AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS kargo_takip_no FROM returned_orders), domestic AS (SELECT * REPLACE (upper(trim(doviz_cinsi)) AS doviz_cinsi) FROM exports WHERE coalesce(upper(trim(doviz_cinsi)) NOT IN ('USD','EUR'), true)), lines AS MATERIALIZED (SELECT row_number() OVER () AS pos, nullif(trim(replace(CAST(siparis_no AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS siparis_no, CASE WHEN regexp_full_match(nullif(trim(replace(CAST(talep_tarihi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(nullif(trim(replace(CAST(talep_tarihi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END AS talep_tarihi, nullif(trim(replace(CAST(iade_nedeni AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS iade_nedeni, nullif(trim(replace(CAST(urun_adi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS urun_adi, nullif(trim(replace(CAST(alt_urun_adi AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS alt_urun_adi, CASE WHEN regexp_full_match(nullif(trim(replace(CAST(siparis_edilen_miktar AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?\d+(\.\d+)?') THEN CAST(nullif(trim(replace(CAST(siparis_edilen_miktar AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END AS siparis_edilen_miktar, CASE WHEN regexp_full_match(nullif(trim(replace(CAST(iade_edilecek_miktar AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?\d+(\.\d+)?') THEN CAST(nullif(trim(replace(CAST(iade_edilecek_miktar AS VARCHAR), chr(160), ' '), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END AS iade_edilecek_miktar FROM return_requests), summary AS (SELECT siparis_no, count(*) AS return_line_count, count(iade_nedeni) AS return_reason_row_count, min(talep_tarihi) AS return_request_date, sum(siparis_edilen_miktar) AS return_qty_ordered, sum(iade_edilecek_miktar) AS return_qty_requested FROM lines WHERE siparis_no IS NOT NULL GROUP BY siparis_no), flagged AS (SELECT d.*, lower(strip_accents(siparis_sureci)) AS status_norm, coalesce(CAST(lower(strip_accents(siparis_sureci)) = 'teslim edildi' AS INTEGER), 0) AS is_delivered, coalesce(CAST(lower(strip_accents(siparis_sureci)) = 'iptal edildi' AS INTEGER), 0) AS is_cancelled, coalesce(CAST(lower(strip_accents(siparis_sureci)) = 'iade edildi' AS INTEGER), 0) AS is_returned, CAST(s.siparis_no IS NOT NULL AS INTEGER) AS has_return_request, s.return_request_date FROM domestic d LEFT JOIN summary s USING (siparis_no)), topc AS (SELECT coalesce(nullif(trim(il_teslimat), ''), 'Bilinmiyor') AS city, count(*) AS n FROM flagged GROUP BY 1 ORDER BY n DESC, city LIMIT 5), dims AS (SELECT siparis_no, 'city' AS dimension, CASE WHEN coalesce(nullif(trim(il_teslimat), ''), 'Bilinmiyor') IN (SELECT city FROM topc) THEN coalesce(nullif(trim(il_teslimat), ''), 'Bilinmiyor') ELSE 'Diğer şehirler' END AS group_value, * EXCLUDE (siparis_no) FROM flagged UNION ALL SELECT siparis_no, 'payment', coalesce(nullif(trim(odeme_tipi), ''), 'Bilinmiyor'), * EXCLUDE (siparis_no) FROM flagged UNION ALL SELECT siparis_no, 'platform', CASE coalesce(nullif(trim(platform), ''), 'Bilinmiyor') WHEN 'mobile_site' THEN 'Mobil site' WHEN 'Masaüstü Site' THEN 'Masaüstü site' ELSE coalesce(nullif(trim(platform), ''), 'Bilinmiyor') END, * EXCLUDE (siparis_no) FROM flagged WHERE NOT contains(lower(coalesce(nullif(trim(platform), ''), 'Bilinmiyor')), 'admin') UNION ALL SELECT siparis_no, 'campaign', CASE WHEN kampanya IS NOT NULL THEN 'Kampanyalı' ELSE 'Kampanyasız' END, * EXCLUDE (siparis_no) FROM flagged UNION ALL SELECT siparis_no, 'bank', coalesce(nullif(trim(banka), ''), 'Bilinmiyor'), * EXCLUDE (siparis_no) FROM flagged WHERE coalesce(nullif(trim(odeme_tipi), ''), 'Bilinmiyor') = 'Kredi Kartı' AND coalesce(nullif(trim(banka), ''), 'Bilinmiyor') <> 'Bilinmiyor') SELECT dimension, group_value, count(*) AS order_count, CAST(sum(is_cancelled) AS BIGINT) AS cancelled_count, sum(is_cancelled)/count(*) AS cancelled_rate, CASE WHEN count(*) > 0 THEN GREATEST(0.0, LEAST(1.0, GREATEST(0.0, ((CAST(sum(is_cancelled) AS DOUBLE)/count(*) + 3.841458820694124/(2*count(*))) / (1 + 3.841458820694124/count(*))) - (1.959963984540054 * sqrt((CAST(sum(is_cancelled) AS DOUBLE)/count(*))*(1-CAST(sum(is_cancelled) AS DOUBLE)/count(*))/count(*) + 3.841458820694124/(4.0*count(*)*count(*))) / (1 + 3.841458820694124/count(*)))))) END AS cancelled_ci_low, CASE WHEN count(*) > 0 THEN GREATEST(0.0, LEAST(1.0, GREATEST(0.0, ((CAST(sum(is_cancelled) AS DOUBLE)/count(*) + 3.841458820694124/(2*count(*))) / (1 + 3.841458820694124/count(*))) + (1.959963984540054 * sqrt((CAST(sum(is_cancelled) AS DOUBLE)/count(*))*(1-CAST(sum(is_cancelled) AS DOUBLE)/count(*))/count(*) + 3.841458820694124/(4.0*count(*)*count(*))) / (1 + 3.841458820694124/count(*)))))) END AS cancelled_ci_high, CAST(sum(is_returned) AS BIGINT) AS returned_count, sum(is_returned)/count(*) AS returned_rate, CASE WHEN count(*) > 0 THEN GREATEST(0.0, LEAST(1.0, GREATEST(0.0, ((CAST(sum(is_returned) AS DOUBLE)/count(*) + 3.841458820694124/(2*count(*))) / (1 + 3.841458820694124/count(*))) - (1.959963984540054 * sqrt((CAST(sum(is_returned) AS DOUBLE)/count(*))*(1-CAST(sum(is_returned) AS DOUBLE)/count(*))/count(*) + 3.841458820694124/(4.0*count(*)*count(*))) / (1 + 3.841458820694124/count(*)))))) END AS returned_ci_low, CASE WHEN count(*) > 0 THEN GREATEST(0.0, LEAST(1.0, GREATEST(0.0, ((CAST(sum(is_returned) AS DOUBLE)/count(*) + 3.841458820694124/(2*count(*))) / (1 + 3.841458820694124/count(*))) + (1.959963984540054 * sqrt((CAST(sum(is_returned) AS DOUBLE)/count(*))*(1-CAST(sum(is_returned) AS DOUBLE)/count(*))/count(*) + 3.841458820694124/(4.0*count(*)*count(*))) / (1 + 3.841458820694124/count(*)))))) END AS returned_ci_high, avg(gecen_sure_dk) AS mean_elapsed_minutes, median(tutar) AS median_order_amount FROM dims GROUP BY 1, 2 HAVING count(*) >= 20
