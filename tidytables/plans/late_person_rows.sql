-- Person versions that landed after a newer version of the same person had landed.
WITH v AS (SELECT url, edited, min(landed_at) AS landed_at, TRY_CAST(edited AS TIMESTAMPTZ) AS ts
           FROM person_records GROUP BY url, edited)
SELECT a.url, a.edited, a.landed_at, arg_max(b.edited, b.ts) AS newer_edited
FROM v a JOIN v b ON a.url = b.url AND b.ts > a.ts AND b.landed_at < a.landed_at
GROUP BY a.url, a.edited, a.landed_at
