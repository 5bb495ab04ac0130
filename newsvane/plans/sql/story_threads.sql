-- uses: unique_headlines
WITH RECURSIVE worded AS (
    SELECT *, min(headline_id) OVER (PARTITION BY title) AS node
    FROM unique_headlines WHERE regexp_matches(title, '\p{L}')
), articles AS (
    SELECT DISTINCT node, url FROM worded
), links AS (
    SELECT DISTINCT a.node, b.node AS neighbour FROM articles a JOIN articles b USING (url)
), reached(node, origin) AS (
    SELECT node, node FROM articles
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (node) WHERE origin < neighbour
)
SELECT thread_id, count(*) AS n_headlines, count(DISTINCT title) AS n_titles,
       count(DISTINCT url) AS n_urls, count(DISTINCT source) AS n_sources,
       min(date) AS first_date, max(date) AS last_date
FROM worded JOIN (SELECT node, min(origin) AS thread_id FROM reached GROUP BY node) USING (node)
GROUP BY thread_id
