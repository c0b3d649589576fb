SELECT label_id, upper(trim(l.bssid, ' ')) AS bssid, is_rogue, labelled_at
FROM ap_labels l
WHERE is_rogue IS NOT NULL AND labelled_at IS NOT NULL
