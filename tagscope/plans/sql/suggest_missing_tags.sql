-- Tags for untagged videos, by how tagged videos that mention a tag use it.
WITH el AS (SELECT u.it.id AS id, u.it.snippet AS s FROM video_responses r, unnest(r.items) AS u(it) WHERE u.it.id IS NOT NULL),
carried AS (
  SELECT DISTINCT id, trim(regexp_replace(lower(t.tag), '[,;:!?()\[\] \t\r\n]+', ' ', 'g'), ' ') AS tag
  FROM el, unnest(el.s.tags) AS t(tag) WHERE trim(regexp_replace(lower(t.tag), '[,;:!?()\[\] \t\r\n]+', ' ', 'g'), ' ') <> ''
), texts AS (
  SELECT DISTINCT id, trim(regexp_replace(lower(x.t), '[,;:!?()\[\] \t\r\n]+', ' ', 'g'), ' ') AS text
  FROM el, unnest([el.s.title, el.s.description]) AS x(t) WHERE x.t IS NOT NULL
), words AS (SELECT id, string_split(text, ' ') AS w FROM texts),
sizes AS (SELECT DISTINCT len(string_split(tag, ' ')) AS n FROM carried),
runs AS (
  SELECT DISTINCT id, array_to_string(w[i : i + n - 1], ' ') AS tag
  FROM (SELECT id, w, n, unnest(range(1, len(w) - n + 2)) AS i FROM words, sizes)
), found AS (
  SELECT r.id, r.tag, r.id IN (SELECT id FROM carried) AS tagged, c.id IS NOT NULL AS carries
  FROM runs r LEFT JOIN carried c ON c.id = r.id AND c.tag = r.tag WHERE r.tag IN (SELECT tag FROM carried)
), shares AS (
  SELECT tag, count(*) AS n_mentioned, count(*) FILTER (carries) AS n_carried FROM found WHERE tagged GROUP BY tag
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY n_carried / n_mentioned DESC, n_carried DESC, tag) AS INTEGER) AS rank,
       tag, n_mentioned, n_carried, n_carried / n_mentioned AS share
FROM found JOIN shares USING (tag) WHERE NOT tagged AND n_carried > 0 QUALIFY rank <= 10
