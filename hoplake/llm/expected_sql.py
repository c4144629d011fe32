"""Reference DuckDB SQL that computes the corpus queries' expected results from the input tables.

Each statement covers the columns of its query that don't depend on a model or on random sampling.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SECRET_COUNTS = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(content,
               '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
               1),
           lambda found: length(found) >= 6)) AS n_assign,
       len(regexp_extract_all(content, 'AKIA[A-Z0-9]{16,}')) AS n_access,
       len(regexp_extract_all(content, '[0-9a-f]{24,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
"""

SOURCE_SIZES = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)
"""

QUALITY_COUNTS = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS content, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(string_split(content, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

FITTING_URL_RULES = """
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/'))
SELECT page_id, host, path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM located LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""
