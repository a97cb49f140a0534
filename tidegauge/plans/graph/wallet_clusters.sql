-- The smallest address spreads along the links until nothing changes.
WITH RECURSIVE paid AS MATERIALIZED {{stablecoin_payments}}, contacts AS (
    SELECT sender AS a, receiver AS b FROM paid WHERE NOT from_bridge AND NOT to_bridge
    UNION
    SELECT receiver, sender FROM paid WHERE NOT from_bridge AND NOT to_bridge
), hubs AS (
    SELECT a FROM contacts GROUP BY a HAVING count(*) > 100
), links AS MATERIALIZED (
    FROM contacts WHERE a NOT IN (FROM hubs) AND b NOT IN (FROM hubs)
), labelled (address, cluster) USING KEY (address) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(l.cluster)
    FROM labelled l
    JOIN links ON links.a = l.address
    JOIN recurring.labelled known ON known.address = links.b
    WHERE l.cluster < known.cluster
    GROUP BY links.b
), bridge_users AS (
    SELECT sender FROM paid WHERE to_bridge UNION SELECT receiver FROM paid WHERE from_bridge
)
SELECT address, cluster, count(*) OVER members AS cluster_size, count(sender) OVER members AS bridge_users
FROM labelled
LEFT JOIN bridge_users ON sender = address
WINDOW members AS (PARTITION BY cluster)
