{sittings}
SELECT row_id, CAST(open AS BIGINT) AS open, CAST(sitting AS BIGINT) AS sitting FROM gm
