WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), judged AS (
    SELECT *,
           (SELECT arg_max(r, length(r.host || r.path)) FROM rules r
            WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host))
              AND starts_with(p.path, r.path)) AS best,
           regexp_matches(regexp_replace(host, '(?s)^.*@|:[0-9]*$', '', 'g'),
                          '(^|[.-])(ads|adult|bets|casino|pills|poker|porn|spam|xxx)($|[.-])') AS is_listed
    FROM parsed p
)
SELECT page_id, host, path, best.host || best.path AS rule,
       coalesce(best.verdict, CASE WHEN is_listed THEN 'block' ELSE 'allow' END) AS verdict, is_listed
FROM judged
