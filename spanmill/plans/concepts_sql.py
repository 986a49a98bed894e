"""DuckDB reference SQL for the queries in :mod:`spanmill.plans.concepts` that have exact results."""

from spanmill.plans.common_sql import MENTIONS, class_of, lower, strip

_LINKED = f"""{MENTIONS},
linked AS (SELECT *, nullif({lower(strip("mention"))}, '') AS name FROM mentions WHERE concept_id != '-1'),
members AS MATERIALIZED (SELECT DISTINCT article_id, concept_id FROM linked)"""


def _select_most_frequent(table: str, key_col: str, value_col: str, alias: str) -> str:
    return f"""(
    SELECT {key_col}, first({value_col} ORDER BY n DESC, first_id) AS {alias}
    FROM (SELECT {key_col}, {value_col}, count(*) AS n, min(annotation_id) AS first_id FROM {table} GROUP BY ALL)
    GROUP BY ALL)"""


UNMAPPED_TYPES = f"""
WITH unmapped AS (
    SELECT *, string_split(coalesce(type_ids, ''), ',') AS ids, ids[1] AS first_type
    FROM annotations WHERE {class_of("first_type")} = 'MISC')
SELECT first_type, count(*) AS annotation_count, count(DISTINCT article_id) AS article_count,
       count(*) / (SELECT count(*) FROM annotations) AS share,
       count(*) FILTER (len([x FOR x IN ids[2:] IF {class_of("x")} != 'MISC']) > 0) AS rescuable, top_mention
FROM unmapped JOIN {_select_most_frequent("unmapped", "first_type", "mention", "top_mention")} USING (first_type)
GROUP BY first_type, top_mention"""

CONCEPT_LEXICON = f"""
WITH {_LINKED}
SELECT concept_id, preferred_name, majority AS entity_class, list_sort(list_distinct(list(name))) AS names,
       count(*) AS annotation_count, count(DISTINCT article_id) AS article_count
FROM linked
JOIN {_select_most_frequent("linked", "concept_id", "mention", "preferred_name")} USING (concept_id)
JOIN {_select_most_frequent("linked", "concept_id", "entity_class", "majority")} USING (concept_id)
GROUP BY concept_id, preferred_name, majority"""

CONCEPT_ARTICLE_INDEX = """
SELECT *, len(starts)::INT AS mention_count,
       row_number() OVER (PARTITION BY concept_id ORDER BY len(starts) DESC, article_id) AS rank_no,
       count(*) OVER (PARTITION BY concept_id) AS article_count
FROM (SELECT concept_id, article_id, pmid, list_sort(list(DISTINCT start_pos)) AS starts
      FROM annotations JOIN articles USING (article_id) WHERE concept_id != '-1' GROUP BY ALL)"""

DRUG_DISEASE_COOCCURRENCE = f"""
WITH {_LINKED},
typed AS (
    SELECT *, count(*) OVER (PARTITION BY concept_id) AS articles
    FROM members JOIN {_select_most_frequent("linked", "concept_id", "entity_class", "majority")} USING (concept_id))
SELECT a.concept_id AS drug_id, b.concept_id AS disease_id, count(*) AS both_articles,
       a.articles AS drug_articles, b.articles AS disease_articles,
       count(*) * (SELECT count(DISTINCT article_id) FROM members) / (a.articles * b.articles) AS lift
FROM typed a JOIN typed b USING (article_id)
WHERE a.majority = 'DRUG' AND b.majority = 'DISEASE'
GROUP BY a.concept_id, b.concept_id, a.articles, b.articles"""

SYNONYM_GROUPS = f"""
WITH RECURSIVE {_LINKED},
namings AS MATERIALIZED (SELECT DISTINCT concept_id, name FROM linked),
links AS MATERIALIZED (SELECT DISTINCT x.concept_id AS a, y.concept_id AS b FROM namings x JOIN namings y USING (name)),
reach AS (
    SELECT concept_id, concept_id AS origin FROM namings
    UNION
    SELECT b, origin FROM reach JOIN links ON a = concept_id WHERE origin < b),
grouped AS (SELECT concept_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT concept_id, group_id, group_size, group_names
FROM grouped JOIN (SELECT group_id, count(DISTINCT concept_id) AS group_size, count(DISTINCT name) AS group_names
                   FROM grouped JOIN namings USING (concept_id) GROUP BY ALL) USING (group_id)"""

_PAGERANK_STEPS = ",".join(f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT concept_id, neighbours, n,
           0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(received, 0) + sum(if(neighbours = 0, score, 0)) OVER () / n)
           AS score
    FROM scores_{step}
    LEFT JOIN (SELECT b, sum(score * share) AS received FROM edges JOIN scores_{step} ON concept_id = a GROUP BY b)
    ON b = concept_id)""" for step in range(20))

CONCEPT_CENTRALITY = f"""
WITH {_LINKED},
edges AS MATERIALIZED (
    SELECT x.concept_id AS a, y.concept_id AS b, count(*) / sum(count(*)) OVER (PARTITION BY x.concept_id) AS share
    FROM members x JOIN members y USING (article_id) WHERE x.concept_id != y.concept_id GROUP BY 1, 2),
scores_0 AS MATERIALIZED (
    SELECT concept_id, count(b) AS neighbours, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT concept_id FROM members) LEFT JOIN edges ON a = concept_id GROUP BY concept_id),
{_PAGERANK_STEPS}
SELECT concept_id, neighbours, score FROM scores_20"""
