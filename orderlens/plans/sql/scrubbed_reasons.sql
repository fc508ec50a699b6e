SELECT iade_nedeni, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(lower(strip_accents(translate(replace(coalesce(iade_nedeni, ''), '_x000D_', ' '), 'ıİ', 'iI'))), 'ß', 'ss'), '(?i)\btr(?:[\s-]*\d){24}\b', ' ', 'g'), '\b\S+@\S+\b', ' ', 'g'), '\+?\d[\d\s().-]{8,}\d', ' ', 'g'), '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')) AS normalized_reason FROM return_requests
