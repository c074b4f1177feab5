{vocab}
, s AS (SELECT DISTINCT row_id, item_id, test_id, CAST(tag AS VARCHAR) AS tag FROM scoring_log)
SELECT s.row_id,
  COALESCE(vi.id, (SELECT id FROM v WHERE col = 'item_id' AND value = 'unknown')) AS item_code,
  COALESCE(vt.id, (SELECT id FROM v WHERE col = 'test_id' AND value = 'unknown')) AS test_code,
  COALESCE(vg.id, (SELECT id FROM v WHERE col = 'tag' AND value = 'unknown')) AS tag_code
FROM s LEFT JOIN v vi ON vi.col = 'item_id' AND vi.value = s.item_id
       LEFT JOIN v vt ON vt.col = 'test_id' AND vt.value = s.test_id
       LEFT JOIN v vg ON vg.col = 'tag' AND vg.value = s.tag
