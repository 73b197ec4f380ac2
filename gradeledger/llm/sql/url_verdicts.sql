-- The longest fitting rule of every URL, and without one the verdict of the unwanted words in its host.
WITH rules (action, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(action, if(
    regexp_matches('.' || host || '.', '[^a-z](casino|poker|bets|betting|pills|viagra|porn|xxx|spam|ads)[^a-z]'),
    'block', 'allow')) AS verdict
FROM located LEFT JOIN LATERAL (
    SELECT action, rule_host || rule_path AS rule FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
