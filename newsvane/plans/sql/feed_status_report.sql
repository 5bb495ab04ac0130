-- uses: parsed_payloads
SELECT source, date, count(*) AS n_payloads, count(articles) AS n_ok,
       count(*) FILTER (articles IS NULL AND NOT is_corrupt) AS n_no_list,
       count(*) FILTER (is_corrupt) AS n_corrupt,
       coalesce(sum(len(articles)), 0)::BIGINT AS n_articles,
       coalesce(sum(len([a FOR a IN articles IF (a ->> 'title') <> ''])), 0)::BIGINT AS n_titled
FROM parsed_payloads
GROUP BY ALL
