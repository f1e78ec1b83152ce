-- uses: payloads
WITH valid AS (
    SELECT *, timezone('UTC', received_at)::DATE AS received_on FROM payloads WHERE verdict = 'valid'
), checked AS (
    SELECT received_on, kind, unnest(['id', 'name', 'subscribed', 'trackCount', 'coverImgUrl']) AS field,
           unnest([p.id IS NULL, p.name IS NULL, p.subscribed IS NULL, p.trackCount IS NULL, p.coverImgUrl IS NULL])
               AS missing
    FROM (SELECT received_on, kind, unnest(playlists) AS p FROM valid)
    UNION ALL
    SELECT received_on, kind, unnest(['id', 'name', 'st']), unnest([s.id IS NULL, s.name IS NULL, st IS NULL])
    FROM (SELECT received_on, kind, unnest(songs) AS s, unnest(statuses[:len(songs)]) AS st FROM valid)
)
SELECT received_on, kind, field, count(*) AS n_entries, count(*) FILTER (missing) AS n_missing,
       n_missing / n_entries AS missing_share
FROM checked GROUP BY received_on, kind, field
