"""DuckDB statements of what each job returns, over the same tables registered as views.

They are written straight from the rules, independently of the Spark plans, and are
used by the test suite to check the jobs.  Views: person_records, api_responses,
fetch_runs, persons, report_segments, version_log, versioned_persons.  The run date is taken the way the jobs take it:
the date of the newest landed row.

DuckDB's case mapping differs from Spark's and Python's for a few characters (dotted
capital I, final sigma, sharp s); statements that change case agree only on text
without them.
"""

from rosterkit.schema import STORED_COLUMNS

# First broken validation rule of a typed record (NULL when valid).
_REASON = r"""
CASE
  WHEN firstname IS NULL OR lastname IS NULL OR email IS NULL OR birthday IS NULL
       OR address IS NULL THEN 'missing_field'
  WHEN NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false) THEN 'bad_email'
  WHEN NOT coalesce(regexp_matches(birthday, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                    AND try_strptime(birthday, '%Y-%m-%d') IS NOT NULL
                    AND TRY_CAST(split_part(birthday, '-', 1) AS INTEGER) >= 1, false)
       THEN 'bad_date'
  WHEN address.street IS NULL OR address.city IS NULL OR address.country IS NULL
       THEN 'bad_address'
END"""

_DATE_OK = r"""coalesce(regexp_matches(birthday, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
  AND try_strptime(birthday, '%Y-%m-%d') IS NOT NULL
  AND TRY_CAST(split_part(birthday, '-', 1) AS INTEGER) >= 1, false)"""

_AS_OF_YEAR = "(SELECT year(max(landed_at) AT TIME ZONE 'UTC') FROM person_records)"

_CAPITALIZE = "upper(left({c}, 1)) || lower(substr({c}, 2))"

# Valid typed records, cleaned.
_CLEANED = rf"""
SELECT record_seq, source_file, row_no, landed_at, id,
       {_CAPITALIZE.format(c='firstname')} AS firstname,
       {_CAPITALIZE.format(c='lastname')} AS lastname,
       lower(email) AS email,
       regexp_replace(phone, '\P{{Nd}}', '', 'g') AS phone,
       birthday, gender, website, image, address
FROM person_records
WHERE ({_REASON}) IS NULL"""

_PROVIDER = "CASE WHEN strpos(lower({e}), '@') > 0 THEN split_part(lower({e}), '@', 2) END"

_AGE_GROUP = rf"""(
  SELECT '[' || lo || '-' || (lo + 9) || ']'
  FROM (SELECT age - (((age % 10) + 10) % 10) AS lo
        FROM (SELECT {_AS_OF_YEAR} - TRY_CAST(left({{b}}, 4) AS INTEGER) AS age)))"""

_IDENTITY_COLS = ("firstname, lastname, email, phone, birthday, gender, website, image, "
                  "address")

VALIDATE_REQUIRED_FIELDS = """
SELECT record_seq, (firstname IS NOT NULL AND lastname IS NOT NULL AND email IS NOT NULL
                    AND birthday IS NOT NULL AND address IS NOT NULL) AS ok
FROM person_records"""

VALIDATE_EMAIL = r"""
SELECT record_seq, email, coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false) AS ok
FROM person_records"""

VALIDATE_DATE = f"SELECT record_seq, birthday, {_DATE_OK} AS ok FROM person_records"

VALIDATE_ADDRESS = """
SELECT record_seq, coalesce(address IS NOT NULL AND address.street IS NOT NULL
                            AND address.city IS NOT NULL AND address.country IS NOT NULL,
                            false) AS ok
FROM person_records"""

VALIDATE_RECORDS = f"SELECT * FROM person_records WHERE ({_REASON}) IS NULL"

REJECTED_RECORDS = f"""
SELECT record_seq, source_file, row_no, reason AS reject_reason
FROM (SELECT *, {_REASON} AS reason FROM person_records) WHERE reason IS NOT NULL"""

REJECT_REASON_COUNTS = f"""
SELECT source_file, reason, count(*) AS rows, count(DISTINCT record_seq) AS distinct_records
FROM (SELECT source_file, record_seq, coalesce({_REASON}, 'valid') AS reason
      FROM person_records)
GROUP BY source_file, reason"""

NORMALIZE_EMAIL = "SELECT record_seq, lower(email) AS email FROM person_records"

CAPITALIZE_NAMES = f"""
SELECT record_seq, {_CAPITALIZE.format(c='firstname')} AS firstname,
       {_CAPITALIZE.format(c='lastname')} AS lastname
FROM person_records"""

NORMALIZE_PHONE = r"""
SELECT record_seq, regexp_replace(phone, '\P{Nd}', '', 'g') AS phone FROM person_records"""

CLEAN_RECORDS = _CLEANED

EMAIL_PROVIDER = f"SELECT record_seq, {_PROVIDER.format(e='email')} AS email_provider FROM person_records"

MASK_EMAIL = f"SELECT record_seq, '****@' || {_PROVIDER.format(e='email')} AS email FROM person_records"

AGE_GROUP = f"""
SELECT record_seq, CASE WHEN {_DATE_OK} THEN {_AGE_GROUP.format(b='birthday')} END AS age_group
FROM person_records"""

MASK_COLUMNS = """
SELECT record_seq, '****' AS firstname, '****' AS lastname, '****' AS phone,
       '****' AS birthday, '****' AS gender, '****' AS street, '****' AS streetName,
       '****' AS buildingNumber, '****' AS zipcode, '****' AS county_code,
       '****' AS latitude, '****' AS longitude, '****' AS website, '****' AS image
FROM person_records"""

FLATTEN_ADDRESS = "SELECT record_seq, address.city AS city, address.country AS country FROM person_records"

_MASKED_ROW = f"""
       '****' AS firstname, '****' AS lastname,
       '****@' || {_PROVIDER.format(e='email')} AS email,
       '****' AS phone, '****' AS birthday, '****' AS gender, '****' AS street,
       '****' AS streetName, '****' AS buildingNumber, city, '****' AS zipcode, country,
       '****' AS county_code, '****' AS latitude, '****' AS longitude, '****' AS website,
       '****' AS image, {_AGE_GROUP.format(b='birthday')} AS age_group,
       {_PROVIDER.format(e='email')} AS email_provider"""

ANONYMIZE_RECORDS = f"""
SELECT record_seq, {_MASKED_ROW}
FROM (SELECT *, address.city AS city, address.country AS country FROM ({_CLEANED}))"""

AGE_GROUP_LOWER_BOUND = r"""
SELECT id, age_group, TRY_CAST(NULLIF(regexp_extract(age_group, '^\[(-?[0-9]+)', 1), '') AS INTEGER)
       AS age_start
FROM persons"""

RECORD_IDENTITY = f"""
SELECT record_seq, min(record_seq) OVER (PARTITION BY {_IDENTITY_COLS}) AS identity_id
FROM ({_CLEANED})"""

DEDUP_KEEP_FIRST = f"""
SELECT DISTINCT * FROM ({_CLEANED})
WHERE record_seq IN (SELECT min(record_seq) FROM ({_CLEANED}) GROUP BY {_IDENTITY_COLS})"""

DUPLICATE_RECORDS = f"""
SELECT record_seq, source_file, first_record_seq FROM (
  SELECT record_seq, source_file,
         min(record_seq) OVER (PARTITION BY {_IDENTITY_COLS}) AS first_record_seq,
         row_number() OVER (PARTITION BY {_IDENTITY_COLS} ORDER BY record_seq) AS k
  FROM ({_CLEANED}))
WHERE k > 1"""

DUPLICATE_GROUP_SIZES = f"""
SELECT min(record_seq) AS first_record_seq, count(*) AS copies,
       count(DISTINCT source_file) AS distinct_files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ({_CLEANED}) GROUP BY {_IDENTITY_COLS} HAVING count(*) > 1"""

_FIRSTS = f"""
SELECT min(record_seq) AS record_seq, any_value(email) AS email,
       any_value(birthday) AS birthday, any_value(address.city) AS city,
       any_value(address.country) AS country
FROM ({_CLEANED}) GROUP BY {_IDENTITY_COLS}"""

SURROGATE_ID = f"SELECT record_seq, row_number() OVER (ORDER BY record_seq) AS id FROM ({_FIRSTS})"

PREPARE_PERSONS_FROM_RECORDS = f"""
SELECT row_number() OVER (ORDER BY record_seq) AS id, {_MASKED_ROW} FROM ({_FIRSTS})"""

STAGE_COUNTS_RECORDS = f"""
WITH c AS (SELECT count(*) AS fetched, count(*) FILTER (WHERE ({_REASON}) IS NULL) AS valid
           FROM person_records),
     u AS (SELECT count(*) AS uniq FROM ({_FIRSTS}))
SELECT fetched, valid, valid AS cleaned, valid - uniq AS duplicates, uniq AS "unique",
       uniq AS anonymized, uniq AS stored
FROM c, u"""

# ---- reports over persons ---------------------------------------------------------

_PCT = "CASE WHEN {t} > 0 THEN CAST((20000 * {n} + {t}) // (2 * {t}) AS DOUBLE) / 100 END"

PROFILE_DISTINCT_COUNTS = """
SELECT count(*) AS total_records, count(DISTINCT city) AS cities,
       count(DISTINCT country) AS countries, count(DISTINCT age_group) AS age_groups,
       count(DISTINCT email_provider) AS providers
FROM persons"""

PROFILE_AGE_DISTRIBUTION = """
SELECT age_group, count(*) AS records,
       CAST(row_number() OVER (ORDER BY count(*) DESC, age_group) AS INTEGER) AS position
FROM persons WHERE age_group IS NOT NULL GROUP BY age_group"""

_TOP_VALUES = """
SELECT {c}, records, position FROM (
  SELECT {c}, count(*) AS records,
         CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) AS INTEGER) AS position
  FROM persons WHERE {c} IS NOT NULL GROUP BY {c})
WHERE position <= 5"""

PROFILE_TOP_COUNTRIES = _TOP_VALUES.format(c="country")
PROFILE_TOP_PROVIDERS = _TOP_VALUES.format(c="email_provider")

PROFILE_RECORDS = f"""
SELECT 'total_records' AS metric, CAST(NULL AS VARCHAR) AS value, count(*) AS records FROM persons
UNION ALL SELECT 'unique_values', 'city', count(DISTINCT city) FROM persons
UNION ALL SELECT 'unique_values', 'country', count(DISTINCT country) FROM persons
UNION ALL SELECT 'unique_values', 'age_group', count(DISTINCT age_group) FROM persons
UNION ALL SELECT 'unique_values', 'email_provider', count(DISTINCT email_provider) FROM persons
UNION ALL SELECT 'most_common_countries', country, records FROM ({PROFILE_TOP_COUNTRIES})
UNION ALL SELECT 'age_group_distribution', age_group, count(*) FROM persons
          WHERE age_group IS NOT NULL GROUP BY age_group
UNION ALL SELECT 'top_email_providers', email_provider, records FROM ({PROFILE_TOP_PROVIDERS})"""

COLUMN_VALUE_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM persons"
    for c in STORED_COLUMNS)

MASKED_OUTPUT_AUDIT = r"""
SELECT id, violation FROM (
  SELECT id, CASE
    WHEN NOT coalesce(firstname = '****' AND lastname = '****' AND phone = '****'
                      AND birthday = '****' AND gender = '****' AND street = '****'
                      AND streetName = '****' AND buildingNumber = '****' AND zipcode = '****'
                      AND county_code = '****' AND latitude = '****' AND longitude = '****'
                      AND website = '****' AND image = '****', false) THEN 'unmasked_column'
    WHEN email IS DISTINCT FROM '****@' || email_provider THEN 'email_mismatch'
    WHEN NOT coalesce(regexp_matches(age_group, '^\[-?[0-9]+--?[0-9]+\]$')
                      AND TRY_CAST(regexp_extract(age_group, '^\[(-?[0-9]+)-', 1) AS BIGINT) % 10 = 0
                      AND TRY_CAST(regexp_extract(age_group, '-(-?[0-9]+)\]$', 1) AS BIGINT)
                          = TRY_CAST(regexp_extract(age_group, '^\[(-?[0-9]+)-', 1) AS BIGINT) + 9,
                      false) THEN 'bad_age_group'
  END AS violation FROM persons)
WHERE violation IS NOT NULL"""

SMALL_SEGMENT_GROUPS = """
SELECT city, country, age_group, email_provider, count(*) AS members
FROM persons GROUP BY city, country, age_group, email_provider HAVING count(*) < 5"""

_SPELLINGS = """
SELECT value_key, spelling, users, spellings FROM (
  SELECT lower(trim({c}, ' ')) AS value_key, {c} AS spelling, count(*) AS users,
         count(*) OVER (PARTITION BY lower(trim({c}, ' '))) AS spellings
  FROM persons WHERE {c} IS NOT NULL GROUP BY {c})
WHERE spellings > 1"""

COUNTRY_SPELLING_VARIANTS = _SPELLINGS.format(c="country")
PROVIDER_SPELLING_VARIANTS = _SPELLINGS.format(c="email_provider")

PROVIDER_SEGMENT_FILTER = """
SELECT id, country, age_group, email_provider FROM persons WHERE email_provider = 'gmail.com'"""

REPORT_SEGMENT_SHARE = f"""
SELECT t AS total_users, n AS segment_users, {_PCT.format(n='n', t='t')} AS segment_percentage,
       100 - {_PCT.format(n='n', t='t')} AS other_percentage
FROM (SELECT count(*) AS t,
             count(*) FILTER (WHERE email_provider = 'gmail.com' AND country = 'Germany') AS n
      FROM persons)"""

_AGE_START = r"TRY_CAST(NULLIF(regexp_extract(age_group, '^\[(-?[0-9]+)', 1), '') AS INTEGER)"

REPORT_SENIOR_COUNT = f"""
SELECT count(*) FILTER (WHERE email_provider = 'gmail.com' AND {_AGE_START} >= 60) AS senior_users
FROM persons"""

REPORT_COUNTRY_COUNTS = """
SELECT country, count(*) AS users FROM persons WHERE email_provider = 'gmail.com' GROUP BY country"""

REPORT_TOP_COUNTRIES = """
SELECT country, users, rnk AS rank, pos AS position FROM (
  SELECT country, count(*) AS users,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rnk,
         CAST(row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST) AS INTEGER) AS pos
  FROM persons WHERE email_provider = 'gmail.com' GROUP BY country)
WHERE rnk <= 3"""

REPORT_AGE_DISTRIBUTION = """
SELECT age_group, count(*) AS users FROM persons WHERE email_provider = 'gmail.com'
GROUP BY age_group"""

REPORT_PACKED_STRINGS = f"""
SELECT (SELECT string_agg(country || ':' || users, '; ' ORDER BY rank, country)
        FROM ({REPORT_TOP_COUNTRIES})) AS top_countries,
       (SELECT string_agg(age_group || ':' || users, '; ' ORDER BY age_group)
        FROM ({REPORT_AGE_DISTRIBUTION})) AS age_distribution"""

REPORT_UNPACK_STRINGS = f"""
WITH packed AS ({REPORT_PACKED_STRINGS}),
parts AS (
  SELECT 'top_countries' AS part, string_split(top_countries, '; ') AS items FROM packed
  WHERE top_countries IS NOT NULL
  UNION ALL
  SELECT 'age_distribution', string_split(age_distribution, '; ') FROM packed
  WHERE age_distribution IS NOT NULL),
items AS (
  SELECT part, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no, unnest(items) AS item
  FROM parts)
SELECT part, item_no,
       CASE WHEN strpos(item, ':') > 0 THEN left(item, length(item) - strpos(reverse(item), ':'))
            ELSE item END AS label,
       CASE WHEN strpos(item, ':') > 0
            THEN TRY_CAST(right(item, strpos(reverse(item), ':') - 1) AS BIGINT) END AS users
FROM items"""

# Exact on tables smaller than the sample the estimate needs (about 80,000 rows).
REPORT_SEGMENT_SHARE_APPROX = """
SELECT t AS total_users,
       CASE WHEN t > 0 THEN CAST(100.0 AS DOUBLE) * n / t END AS segment_percentage_estimate
FROM (SELECT count(*) AS t,
             count(*) FILTER (WHERE email_provider = 'gmail.com' AND country = 'Germany') AS n
      FROM persons)"""

PERSONS_SEGMENT_REPORT = f"""
SELECT s.total_users, s.segment_percentage, p.top_countries, c.senior_users, p.age_distribution
FROM ({REPORT_SEGMENT_SHARE}) s, ({REPORT_SENIOR_COUNT}) c, ({REPORT_PACKED_STRINGS}) p"""

SEGMENT_REPORT_BATCH = f"""
WITH t AS (SELECT count(*) AS total_users FROM persons),
seg AS (
  SELECT s.segment_id,
         (SELECT count(*) FROM persons p WHERE p.email_provider = s.provider
                                           AND p.country = s.country) AS segment_users,
         (SELECT count(*) FROM persons p WHERE p.email_provider = s.provider
                                           AND {_AGE_START.replace('age_group', 'p.age_group')} >= s.min_age)
           AS senior_users
  FROM report_segments s),
cc AS (
  SELECT s.segment_id, s.top_n, p.country, count(*) AS users
  FROM report_segments s JOIN persons p ON p.email_provider = s.provider
  GROUP BY s.segment_id, s.top_n, p.country),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY segment_id ORDER BY users DESC) AS rnk FROM cc),
packed AS (
  SELECT segment_id, string_agg(country || ':' || users, '; ' ORDER BY rnk, country)
         AS top_countries
  FROM ranked WHERE rnk <= top_n GROUP BY segment_id)
SELECT seg.segment_id, t.total_users, seg.segment_users,
       {_PCT.format(n='seg.segment_users', t='t.total_users')} AS segment_percentage,
       seg.senior_users, packed.top_countries
FROM seg CROSS JOIN t LEFT JOIN packed USING (segment_id)"""

PROVIDER_COUNTRY_SHARE = f"""
SELECT email_provider, country, users, {_PCT.format(n='users', t='t')} AS share_percentage
FROM (SELECT email_provider, country, count(*) AS users FROM persons
      GROUP BY email_provider, country),
     (SELECT count(*) AS t FROM persons)"""

PROVIDER_TOP_COUNTRIES = """
SELECT email_provider, country, users, rnk AS rank, pos AS position FROM (
  SELECT email_provider, country, count(*) AS users,
         CAST(rank() OVER (PARTITION BY email_provider ORDER BY count(*) DESC) AS INTEGER) AS rnk,
         CAST(row_number() OVER (PARTITION BY email_provider
                                 ORDER BY count(*) DESC, country NULLS LAST) AS INTEGER) AS pos
  FROM persons WHERE email_provider IS NOT NULL GROUP BY email_provider, country)
WHERE rnk <= 3"""

PROVIDER_AGE_DISTRIBUTION = """
SELECT email_provider, age_group, count(*) AS users FROM persons GROUP BY email_provider, age_group"""

# The report over the stored rows built from the typed records.
PREPARE_AND_REPORT = ("WITH stored AS (" + PREPARE_PERSONS_FROM_RECORDS + ")\n"
                      + PERSONS_SEGMENT_REPORT.replace("FROM persons", "FROM stored"))

# ---- fetch runs and landed responses ----------------------------------------------------

FETCH_RUN_CHUNK_PLAN = """
SELECT run_id, CAST(i AS INTEGER) AS chunk_no,
       CAST(least(chunk_size, total_quantity - i * chunk_size) AS INTEGER) AS quantity
FROM fetch_runs, range(0, (total_quantity + chunk_size - 1) // chunk_size) r(i)
WHERE total_quantity > 0 AND chunk_size > 0"""

# One row per distinct response with whether it succeeded and how many records it carried.
_OUTCOMES = """
SELECT response_id, run_id, chunk_no, requested_quantity, status_code, fetched_at,
       status_code = 200 AND coalesce(json_type(j) = 'OBJECT'
                                      AND json_type(j, '$.data') = 'ARRAY', false) AS ok,
       CASE WHEN status_code = 200 AND json_type(j) = 'OBJECT'
                 AND json_type(j, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(j, '$.data') AS BIGINT) END AS n,
       CASE WHEN j IS NULL THEN 'not_json'
            WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(j, '$.data'), 'NULL') <> 'ARRAY' THEN 'no_data'
       END AS reason
FROM (SELECT DISTINCT ON (response_id) *,
             CASE WHEN coalesce(json_valid(body), false) THEN body END AS j
      FROM api_responses)"""

MALFORMED_RESPONSES = f"""
SELECT response_id, run_id, chunk_no, reason FROM ({_OUTCOMES})
WHERE status_code = 200 AND reason IS NOT NULL"""

SHORT_RESPONSES = f"""
SELECT response_id, run_id, chunk_no, requested_quantity, CAST(n AS INTEGER) AS received
FROM ({_OUTCOMES}) WHERE ok AND n < requested_quantity"""

FETCH_CHUNK_STATUS = f"""
WITH o AS ({_OUTCOMES}),
plan AS ({FETCH_RUN_CHUNK_PLAN}),
per AS (SELECT run_id, chunk_no, count(*) AS attempts,
               arg_max(status_code, (fetched_at, response_id)) AS last_status,
               bool_or(ok) AS succeeded,
               arg_max(n, (fetched_at, response_id)) FILTER (WHERE ok) AS received
        FROM o GROUP BY run_id, chunk_no)
SELECT plan.run_id, plan.chunk_no, plan.quantity, coalesce(per.attempts, 0) AS attempts,
       per.last_status, coalesce(per.succeeded, false) AS succeeded,
       coalesce(per.received, 0) AS received
FROM plan LEFT JOIN per USING (run_id, chunk_no)"""

RESUME_STOPPED_RUNS = f"""
SELECT run_id, chunk_no, quantity FROM ({FETCH_CHUNK_STATUS}) WHERE NOT succeeded"""

RUN_FETCH_SUMMARY = f"""
WITH st AS ({FETCH_CHUNK_STATUS}),
att AS (SELECT run_id, count(DISTINCT response_id) AS attempts FROM api_responses GROUP BY run_id)
SELECT r.run_id, r.status,
       (SELECT count(*) FROM st WHERE st.run_id = r.run_id) AS planned_chunks,
       (SELECT count(*) FROM st WHERE st.run_id = r.run_id AND st.succeeded) AS succeeded_chunks,
       coalesce(att.attempts, 0) AS attempts,
       CAST(r.total_quantity AS BIGINT) AS requested,
       CAST(coalesce((SELECT sum(received) FROM st WHERE st.run_id = r.run_id), 0) AS BIGINT) AS received
FROM fetch_runs r LEFT JOIN att USING (run_id)"""

# ---- versions of the stored table, and its released copy -----------------------------------

_COMMITTED = """
SELECT version_id, committed_at, row_number() OVER (ORDER BY committed_at, version_id) AS place
FROM version_log WHERE committed_at IS NOT NULL"""

STORED_TABLE_VERSIONS = f"""
SELECT v.version_id, any_value(v.committed_at) AS committed_at, count(p.version_id) AS total_records,
       count(DISTINCT city) AS cities, count(DISTINCT country) AS countries,
       count(DISTINCT age_group) AS age_groups, count(DISTINCT email_provider) AS providers,
       any_value(v.place) = (SELECT count(*) FROM ({_COMMITTED})) AS is_current
FROM ({_COMMITTED}) v LEFT JOIN versioned_persons p USING (version_id) GROUP BY v.version_id"""

_VERSION_VALUES = " UNION ALL ".join(
    f"SELECT version_id, '{c}' AS column_name, {c} AS value FROM versioned_persons"
    for c in ["city", "country", "age_group", "email_provider"])

STORED_VERSION_CHANGES = f"""
WITH v AS ({_COMMITTED}),
n AS (SELECT place, column_name, value, count(*) AS users
      FROM ({_VERSION_VALUES}) JOIN v USING (version_id) GROUP BY ALL)
SELECT now.version_id, old.version_id AS previous_version_id, k.column_name, k.value,
       coalesce(b.users, 0) AS previous_users, coalesce(a.users, 0) AS users
FROM v AS now JOIN v AS old ON old.place = now.place - 1
JOIN (SELECT DISTINCT place + d AS place, column_name, value FROM n, range(2) r(d)) k ON k.place = now.place
LEFT JOIN n AS a ON a.place = k.place AND a.column_name = k.column_name AND a.value IS NOT DISTINCT FROM k.value
LEFT JOIN n AS b ON b.place = k.place - 1 AND b.column_name = k.column_name
                AND b.value IS NOT DISTINCT FROM k.value
WHERE coalesce(a.users, 0) <> coalesce(b.users, 0)"""

DISTINCT_VALUES_OVER_VERSIONS = f"""
WITH v AS ({_COMMITTED})
SELECT now.version_id, now.place AS versions, count(DISTINCT city) AS cities, count(DISTINCT country) AS countries,
       count(DISTINCT age_group) AS age_groups, count(DISTINCT email_provider) AS providers
FROM v AS now JOIN v AS old ON old.place <= now.place
LEFT JOIN versioned_persons p ON p.version_id = old.version_id GROUP BY now.version_id, now.place"""

RELEASE_K_ANONYMOUS_PERSONS = """
WITH a AS (SELECT id, country, age_group, email_provider,
                  CASE WHEN count(*) OVER (PARTITION BY city, country, age_group, email_provider) < 5
                       THEN '****' ELSE city END AS city FROM persons),
b AS (SELECT id, city, age_group, email_provider,
             CASE WHEN count(*) OVER (PARTITION BY city, country, age_group, email_provider) < 5
                  THEN '****' ELSE country END AS country FROM a)
SELECT id, city, country, age_group, email_provider FROM b
QUALIFY count(*) OVER (PARTITION BY city, country, age_group, email_provider) >= 5"""
