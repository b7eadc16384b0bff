"""Expected-result SQL for the batch queries, in DuckDB's dialect.

Landing times are returned as plain TIMESTAMP values in UTC, as Spark
returns them with a UTC session time zone.

Each constant states what one query of :mod:`vicinity.plans.batch` returns,
written the plain way (a bare distance predicate, correlated conditions,
exact median), over views named after the tables. The tests run them in
DuckDB and compare results with the Spark plans, which share no code with
them. Queries whose answer is approximate have no SQL here.
"""

from __future__ import annotations

# Squared distance between aliases a and b, on BIGINT.
_D2 = "((CAST({a}.x AS BIGINT) - {b}.x) * (CAST({a}.x AS BIGINT) - {b}.x) + (CAST({a}.y AS BIGINT) - {b}.y) * (CAST({a}.y AS BIGINT) - {b}.y))"


def _d2(a: str, b: str) -> str:
    return _D2.format(a=a, b=b)


# -- contact tracing -------------------------------------------------------------

CONTACT_PAIRS_SQL = f"""
SELECT p.id AS person_id, i.id AS infected_id
FROM people p JOIN infected i ON {_d2('p', 'i')} <= 36 AND p.id <> i.id
"""

NEAREST_INFECTED_SQL = f"""
SELECT person_id, infected_id, sqrt(CAST(d2 AS DOUBLE)) AS distance
FROM (
    SELECT p.id AS person_id, i.id AS infected_id, {_d2('p', 'i')} AS d2,
           row_number() OVER (PARTITION BY p.id ORDER BY {_d2('p', 'i')}, i.id) AS nr
    FROM people p
    LEFT JOIN infected i ON i.id <> p.id AND p.x + p.y IS NOT NULL AND i.x + i.y IS NOT NULL
)
WHERE nr = 1
"""

CONTACT_PAIRS_AT_RADIUS_SQL = f"""
SELECT p.id AS person_id, i.id AS infected_id
FROM people p JOIN infected i ON {_d2('p', 'i')} <= 225 AND p.id <> i.id
"""

CONTACTS_WITHIN_DISTANCE_BAND_SQL = f"""
SELECT p.id AS person_id, i.id AS infected_id, sqrt(CAST({_d2('p', 'i')} AS DOUBLE)) AS distance
FROM people p JOIN infected i ON {_d2('p', 'i')} BETWEEN 37 AND 225 AND p.id <> i.id
"""

CONTACT_COUNTS_BY_CELL_RADIUS_SQL = f"""
SELECT CAST(floor(p.x / 100) AS INTEGER) AS cell_x, CAST(floor(p.y / 100) AS INTEGER) AS cell_y,
       CAST(r.radius AS INTEGER) AS radius, count(*) AS num_pairs
FROM people p JOIN infected i ON {_d2('p', 'i')} <= 225 AND p.id <> i.id
JOIN (VALUES (6), (10), (15)) r(radius) ON {_d2('p', 'i')} <= r.radius * r.radius
GROUP BY 1, 2, 3
"""

CONTACT_PAIRS_WITH_DISTANCE_SQL = f"""
SELECT p.id AS person_id, i.id AS infected_id, sqrt(CAST({_d2('p', 'i')} AS DOUBLE)) AS distance
FROM people p JOIN infected i ON {_d2('p', 'i')} <= 36 AND p.id <> i.id
"""

CONTACT_IDS_SQL = f"""
SELECT DISTINCT p.id AS person_id
FROM people p JOIN infected i ON {_d2('p', 'i')} BETWEEN 1 AND 36
"""

INFECTED_PEOPLE_SQL = """
SELECT id, x, y FROM people_status WHERE infected = 'yes'
"""

CONTACT_COUNTS_SQL = f"""
WITH inf AS (
  SELECT row_number() OVER () AS rid, id, x, y FROM people_status WHERE infected = 'yes')
SELECT inf.id AS infected_id, count(s.id) AS num_contacts
FROM inf LEFT JOIN people_status s ON {_d2('s', 'inf')} <= 36 AND s.id <> inf.id
GROUP BY inf.rid, inf.id
"""

CONTACT_COUNTS_NONZERO_SQL = f"""
SELECT i.id AS infected_id, count(*) AS num_contacts
FROM people_status i JOIN people_status s ON {_d2('s', 'i')} BETWEEN 1 AND 36
WHERE i.infected = 'yes'
GROUP BY i.id
"""

INFECTED_CONTACT_MATCHES_SQL = f"""
WITH inf AS (
  SELECT row_number() OVER () AS rid, id, x, y FROM people_status WHERE infected = 'yes')
SELECT inf.id AS infected_id, s.id AS person_id
FROM inf LEFT JOIN people_status s ON {_d2('s', 'inf')} <= 36 AND s.id <> inf.id
"""

CONTACTS_PER_PERSON_SQL = f"""
SELECT p.id AS person_id, count(DISTINCT i.id) AS num_infected
FROM people p JOIN infected i ON {_d2('p', 'i')} <= 36 AND p.id <> i.id
GROUP BY p.id
"""

INFECTED_WITHOUT_CONTACTS_SQL = f"""
SELECT DISTINCT i.id AS infected_id
FROM infected i
WHERE NOT EXISTS (
  SELECT 1 FROM infected j JOIN people p ON {_d2('p', 'j')} <= 36 AND p.id <> j.id
  WHERE j.id = i.id)
"""

CONTACT_DENSITY_BY_CELL_SQL = f"""
SELECT CAST(floor(p.x / 100) AS INTEGER) AS cell_x, CAST(floor(p.y / 100) AS INTEGER) AS cell_y,
       count(*) AS num_pairs
FROM people p JOIN infected i ON {_d2('p', 'i')} <= 36 AND p.id <> i.id
GROUP BY 1, 2
"""

EXPOSURE_HOPS_SQL = f"""
WITH RECURSIVE walk(id, hop) AS (
  SELECT DISTINCT p.id, 1 FROM people p JOIN infected i ON {_d2('p', 'i')} <= 36 AND p.id <> i.id
  UNION
  SELECT DISTINCT p.id, w.hop + 1
  FROM walk w JOIN people q ON q.id = w.id JOIN people p ON {_d2('p', 'q')} <= 36 AND p.id <> q.id
  WHERE w.hop < 3)
SELECT id AS person_id, CAST(min(hop) AS INTEGER) AS hop
FROM walk WHERE id NOT IN (SELECT id FROM infected)
GROUP BY id
"""

CONTACT_CLUSTERS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT p.id AS a, i.id AS b FROM people p JOIN infected i ON {_d2('p', 'i')} <= 36 AND p.id <> i.id),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(id, r) AS (
  SELECT a, a FROM und
  UNION
  SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a)
SELECT id, min(r) AS cluster_id, count(DISTINCT r) AS cluster_size FROM reach GROUP BY id
"""

# -- purchases ---------------------------------------------------------------------

_T1 = "SELECT * FROM purchases WHERE TransTotal > CAST(600 AS FLOAT)"

HIGH_VALUE_PURCHASES_SQL = _T1

PURCHASE_STATS_EXACT_SQL = f"""
SELECT TransNumItems, median(CAST(TransTotal AS DOUBLE)) AS MedianTotal,
       min(TransTotal) AS MinTotal, max(TransTotal) AS MaxTotal
FROM ({_T1}) t1 GROUP BY TransNumItems
"""

YOUNG_CUSTOMERS_SQL = """
SELECT * FROM customers WHERE Age BETWEEN 18 AND 25
"""

_T3 = f"""
SELECT t.CustID, c.Age, CAST(sum(t.TransNumItems) AS BIGINT) AS TotalNumItems,
       sum(CAST(t.TransTotal AS DOUBLE)) AS TotalAmountSpent
FROM ({_T1}) t JOIN customers c ON c.ID = t.CustID
WHERE c.Age BETWEEN 18 AND 25
GROUP BY t.CustID, c.Age
"""

CUSTOMER_SPEND_SQL = _T3

PURCHASES_WITHOUT_CUSTOMER_SQL = f"""
SELECT * FROM ({_T1}) t
WHERE t.CustID IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.ID = t.CustID)
"""

YOUNG_CUSTOMERS_WITHOUT_PURCHASES_SQL = f"""
SELECT DISTINCT ID, Age FROM customers c
WHERE Age BETWEEN 18 AND 25
  AND NOT EXISTS (SELECT 1 FROM ({_T1}) t WHERE t.CustID = c.ID)
"""

TOP_YOUNG_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalAmountSpent DESC, CustID, Age) AS INTEGER) AS rank,
       CustID, Age, TotalNumItems, TotalAmountSpent
FROM ({_T3}) t3
ORDER BY rank LIMIT 10
"""

SPEND_BY_COUNTRY_SQL = f"""
SELECT c.CountryCode, count(*) AS num_purchases, CAST(sum(t.TransNumItems) AS BIGINT) AS TotalNumItems,
       sum(CAST(t.TransTotal AS DOUBLE)) AS TotalAmountSpent
FROM ({_T1}) t JOIN customers c ON c.ID = t.CustID
GROUP BY c.CountryCode
"""

# -- landed files --------------------------------------------------------------------


def _cleaned(table: str, once: bool = True, keep_empty: bool = False) -> str:
    """Lines of each file's earliest delivery (or all deliveries), carriage
    return dropped, empty lines skipped (or kept), split into the list f."""
    source = table
    if once:
        source = (
            f"(SELECT l.* FROM {table} l JOIN (SELECT source_file, min(landed_at) AS landed_at "
            f"FROM {table} GROUP BY source_file) d USING (source_file, landed_at))"
        )
    return f"""
  SELECT source_file, line_no, landed_at, line, string_split(line, ',') AS f
  FROM (SELECT source_file, line_no, landed_at,
               CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
        FROM {source} s) c
  WHERE {keep_empty} OR line <> ''"""


def _int_ok(e: str, t: str = "BIGINT") -> str:
    return f"(regexp_full_match({e}, '-?[0-9]+') AND TRY_CAST({e} AS {t}) IS NOT NULL)"


def _int(e: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({e}, '-?[0-9]+') THEN TRY_CAST({e} AS {t}) END"


def _dec(e: str) -> str:
    return f"CASE WHEN regexp_full_match({e}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({e} AS FLOAT) END"


def _bad_int(e: str) -> str:
    return f"({e} IS NOT NULL AND {e} <> '' AND NOT regexp_full_match({e}, '-?[0-9]+'))"


def _bad_dec(e: str) -> str:
    return f"({e} IS NOT NULL AND {e} <> '' AND NOT regexp_full_match({e}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"


_POINTS_CHECKED = f"""
WITH cleaned AS ({_cleaned('point_lines', keep_empty=True)}),
kinds AS (SELECT *, regexp_extract(source_file, '([^/]+)/[^/]*$', 1) AS kind FROM cleaned),
checked AS (
  SELECT *, COALESCE(
    (CASE kind WHEN 'people' THEN 3 WHEN 'infected' THEN 3 WHEN 'people-some-infected' THEN 4 END) = len(f)
    AND {_int_ok('f[1]')}
    AND (f[2] = '' OR {_int_ok('f[2]', 'INTEGER')})
    AND (f[3] = '' OR {_int_ok('f[3]', 'INTEGER')}), false) AS ok
  FROM kinds)
"""

_POINTS = f"""
SELECT kind, TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(NULLIF(f[2], '') AS INTEGER) AS x,
       TRY_CAST(NULLIF(f[3], '') AS INTEGER) AS y,
       CASE WHEN kind = 'people-some-infected' THEN NULLIF(f[4], '') END AS status
FROM checked WHERE ok
"""

READ_POINT_FILES_SQL = _POINTS_CHECKED + _POINTS

POINT_FILE_REJECTS_SQL = _POINTS_CHECKED + "SELECT source_file, line_no, line FROM checked WHERE NOT ok AND line <> ''"

POINT_FILE_REPORT_SQL = _POINTS_CHECKED + """
SELECT source_file, any_value(kind) AS kind, count(*) FILTER (WHERE line <> '') AS data_lines,
       count(*) FILTER (WHERE NOT ok AND line <> '') AS rejected_lines, CAST(min(landed_at) AS TIMESTAMP) AS first_landed_at
FROM checked GROUP BY source_file
"""


def _purchases_from_lines(header: bool, more: str = "") -> str:
    where = "WHERE line_no > 1" if header else ""
    return f"""
SELECT {_int('f[1]', 'BIGINT')} AS TransID, {_int('f[2]', 'BIGINT')} AS CustID,
       {_dec('f[3]')} AS TransTotal, {_int('f[4]', 'INTEGER')} AS TransNumItems,
       NULLIF(f[5], '') AS TransDesc{more}
FROM ({_cleaned('purchase_lines')}) c {where}
"""


READ_PURCHASE_FILES_SQL = _purchases_from_lines(True)
READ_PURCHASES_HEADERLESS_SQL = _purchases_from_lines(False)

_PURCHASE_BAD = (
    f"(len(f) <> 5 OR {_bad_int('f[1]')} OR {_bad_int('f[2]')} OR {_bad_dec('f[3]')} OR {_bad_int('f[4]')})"
)

PURCHASE_FILE_REJECTS_SQL = f"""
SELECT source_file, line_no, line FROM ({_cleaned('purchase_lines')}) c
WHERE line_no > 1 AND {_PURCHASE_BAD}
"""

PURCHASE_FILE_REPORT_SQL = f"""
SELECT source_file, count(*) FILTER (WHERE line <> '' AND line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line <> '' AND line_no > 1 AND {_PURCHASE_BAD}) AS rejected_lines,
       CAST(min(landed_at) AS TIMESTAMP) AS first_landed_at
FROM ({_cleaned('purchase_lines', keep_empty=True)}) c GROUP BY source_file
"""


def _customers_from_lines(header: bool) -> str:
    where = "WHERE line_no > 1" if header else ""
    return f"""
SELECT {_int('f[1]', 'BIGINT')} AS ID, NULLIF(f[2], '') AS Name, {_int('f[3]', 'INTEGER')} AS Age,
       {_int('f[4]', 'INTEGER')} AS CountryCode, {_dec('f[5]')} AS Salary
FROM ({_cleaned('customer_lines')}) c {where}
"""


READ_CUSTOMER_FILES_SQL = _customers_from_lines(True)

_CUSTOMER_BAD = f"(len(f) <> 5 OR {_bad_int('f[1]')} OR {_bad_int('f[3]')} OR {_bad_int('f[4]')} OR {_bad_dec('f[5]')})"

CUSTOMER_FILE_REJECTS_SQL = f"""
SELECT source_file, line_no, line FROM ({_cleaned('customer_lines')}) c
WHERE line_no > 1 AND {_CUSTOMER_BAD}
"""

CUSTOMER_FILE_REPORT_SQL = f"""
SELECT source_file, count(*) FILTER (WHERE line <> '' AND line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line <> '' AND line_no > 1 AND {_CUSTOMER_BAD}) AS rejected_lines,
       CAST(min(landed_at) AS TIMESTAMP) AS first_landed_at
FROM ({_cleaned('customer_lines', keep_empty=True)}) c GROUP BY source_file
"""

REDELIVERED_FILES_SQL = """
WITH d AS (
  SELECT source_file, landed_at FROM point_lines
  UNION SELECT source_file, landed_at FROM customer_lines
  UNION SELECT source_file, landed_at FROM purchase_lines)
SELECT source_file, count(*) AS n_deliveries, CAST(min(landed_at) AS TIMESTAMP) AS first_landed_at, CAST(max(landed_at) AS TIMESTAMP) AS last_landed_at
FROM d GROUP BY source_file HAVING count(*) >= 2
"""

RESENT_PURCHASES_SQL = f"""
WITH ids AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS TransID, source_file, landed_at
  FROM ({_cleaned('purchase_lines', once=False)}) c
  WHERE line_no > 1 AND regexp_full_match(f[1], '-?[0-9]+'))
SELECT TransID, count(DISTINCT source_file) AS n_files, CAST(min(landed_at) AS TIMESTAMP) AS first_landed_at,
       CAST(max(landed_at) AS TIMESTAMP) AS last_landed_at
FROM ids WHERE TransID IS NOT NULL
GROUP BY TransID HAVING count(DISTINCT source_file) >= 2
"""

# -- end-to-end jobs from landed files ----------------------------------------------


def _from_points(body: str) -> str:
    """Contact SQL over the point tables parsed from landed files."""
    return f"""
{_POINTS_CHECKED},
parsed AS ({_POINTS}),
people AS (SELECT id, x, y FROM parsed WHERE kind = 'people'),
infected AS (SELECT id, x, y FROM parsed WHERE kind = 'infected'),
people_status AS (SELECT id, x, y, status AS infected FROM parsed WHERE kind = 'people-some-infected')
{body}"""


CONTACT_PAIRS_JOB_SQL = _from_points(CONTACT_PAIRS_SQL)
CONTACT_IDS_JOB_SQL = _from_points(CONTACT_IDS_SQL)
CONTACT_COUNTS_JOB_SQL = _from_points(
    f"""
, inf AS (SELECT row_number() OVER () AS rid, id, x, y FROM people_status WHERE infected = 'yes')
SELECT inf.id AS infected_id, count(s.id) AS num_contacts
FROM inf LEFT JOIN people_status s ON {_d2('s', 'inf')} <= 36 AND s.id <> inf.id
GROUP BY inf.rid, inf.id
"""
)
CONTACT_COUNTS_NONZERO_JOB_SQL = _from_points(CONTACT_COUNTS_NONZERO_SQL)

_T1_FROM_LINES = f"SELECT * FROM ({READ_PURCHASE_FILES_SQL}) p WHERE TransTotal > CAST(600 AS FLOAT)"

HIGH_VALUE_PURCHASES_JOB_SQL = _T1_FROM_LINES

CURRENT_PURCHASES_JOB_SQL = f"""
SELECT TransID, CustID, TransTotal, TransNumItems, TransDesc, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY TransID ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS nr
      FROM ({_purchases_from_lines(True, ", source_file, line_no, landed_at")}) p)
WHERE nr = 1 AND TransID IS NOT NULL
"""

NEW_CONTACTS_BY_DAY_JOB_SQL = f"""
{_POINTS_CHECKED},
points AS (SELECT kind, TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(f[2] AS INTEGER) AS x, TRY_CAST(f[3] AS INTEGER) AS y,
                  CAST(CAST(landed_at AS TIMESTAMP) AS DATE) AS day FROM checked WHERE ok),
pairs AS (SELECT p.id AS person_id, i.id AS infected_id, min(greatest(p.day, i.day)) AS day
          FROM points p JOIN points i ON {_d2('p', 'i')} <= 36 AND p.id <> i.id
          WHERE p.kind = 'people' AND i.kind = 'infected' GROUP BY 1, 2),
exposed AS (SELECT person_id, min(day) AS day FROM pairs GROUP BY 1)
SELECT day, count(*) AS new_contacts, (SELECT count(*) FROM exposed e WHERE e.day = pairs.day) AS new_people
FROM pairs GROUP BY day
"""

PURCHASE_STATS_EXACT_JOB_SQL = f"""
SELECT TransNumItems, median(CAST(TransTotal AS DOUBLE)) AS MedianTotal,
       min(TransTotal) AS MinTotal, max(TransTotal) AS MaxTotal
FROM ({_T1_FROM_LINES}) t1 GROUP BY TransNumItems
"""

CUSTOMER_SPEND_JOB_SQL = f"""
SELECT t.CustID, c.Age, CAST(sum(t.TransNumItems) AS BIGINT) AS TotalNumItems,
       sum(CAST(t.TransTotal AS DOUBLE)) AS TotalAmountSpent
FROM ({_T1_FROM_LINES}) t JOIN ({READ_CUSTOMER_FILES_SQL}) c ON c.ID = t.CustID
WHERE c.Age BETWEEN 18 AND 25
GROUP BY t.CustID, c.Age
"""

PURCHASE_REPORTS_JOB_SQL = f"""
WITH t1 AS ({_T1_FROM_LINES}), t3 AS ({CUSTOMER_SPEND_JOB_SQL})
SELECT 'T1' AS report, count(*) AS num_rows, CAST(min(TransTotal) AS DOUBLE) AS smallest, CAST(max(TransTotal) AS DOUBLE) AS largest FROM t1
UNION ALL
SELECT 'T2', count(DISTINCT coalesce(TransNumItems, -1)), CAST(min(TransTotal) AS DOUBLE), CAST(max(TransTotal) AS DOUBLE) FROM t1
UNION ALL
SELECT 'T3', count(*), min(TotalAmountSpent), max(TotalAmountSpent) FROM t3
"""

PURCHASE_SESSION_SPEND_SQL = f"""
SELECT t.CustID, c.Age, CAST(sum(t.TransNumItems) AS BIGINT) AS total_num_items,
       sum(CAST(t.TransTotal AS DOUBLE)) AS total_amount_spent
FROM (SELECT * FROM ({READ_PURCHASES_HEADERLESS_SQL}) p WHERE TransTotal > CAST(600 AS FLOAT)) t
JOIN ({_customers_from_lines(False)}) c ON c.ID = t.CustID
WHERE c.Age BETWEEN 18 AND 25
GROUP BY t.CustID, c.Age
"""

EXPORT_PEOPLE_CSV_SQL = "SELECT id, x, y FROM people"

EXPORT_PURCHASES_CSV_SQL = "SELECT TransID, CustID, TransTotal, TransNumItems, TransDesc FROM purchases"

PURCHASES_CSV_HEADER_AS_DATA_SQL = """
SELECT TransID, CustID, TransTotal, TransNumItems, TransDesc FROM purchases
UNION ALL
SELECT NULL, NULL, NULL, NULL, 'TransDesc'
"""

FLAG_INFECTED_SQL = """
SELECT p.id, p.x, p.y,
       CASE WHEN EXISTS (SELECT 1 FROM infected i WHERE i.id = p.id) THEN 'yes' ELSE 'no' END AS infected
FROM people p
"""
