"""SQL text fragments for the reference queries that state results in plain SQL.

The reference queries run on DuckDB over the same Parquet tables and serve as
independent checks of the DataFrame jobs.  The fragments spell out the same
rules as :mod:`archivepulse.functions.columns`, with the default policy values.
"""

# Kept uploads: an address that is present and not one of the automation addresses.
KEPT = (
    "changed_by_email IS NOT NULL AND changed_by_email NOT IN "
    "('bot0@example.org', 'bot1@example.org', 'bot2@example.org')"
)
# Named uploads also carry an uploader name.
NAMED = f"{KEPT} AND changed_by_name IS NOT NULL AND changed_by_name <> ''"


def week_ms(ts: str) -> str:
    """Epoch ms of Monday 00:00 UTC of the week of ``ts`` (zone-free arithmetic)."""
    us = f"epoch_us({ts})"
    return f"(({us} - ((({us} + 259200000000) % 604800000000) + 604800000000) % 604800000000) // 1000)"


def whole_second_ms(ts: str) -> str:
    us = f"epoch_us({ts})"
    return f"(({us} - ((({us}) % 1000000) + 1000000) % 1000000) // 1000)"


def release(dist: str = "distribution") -> str:
    return f"split_part({dist}, '-', 1)"


def valid_address(email: str = "email") -> str:
    return f"regexp_full_match({email}, '[A-Za-z0-9_.+=-]+@([A-Za-z0-9-]+\\.)*[A-Za-z]{{2,}}\\n?')"


def strip_space(text: str) -> str:
    cls = r"[\s\x{0B}\x{85}\p{Z}]"
    return f"regexp_replace({text}, '^{cls}+|{cls}+$', '', 'g')"


# The people table, decided by the four ordered rules (sponsor domain, directory
# address, first deciding team of the last valid address's account, staff list).
PEOPLE_CTES = f"""
ids AS (
  SELECT changed_by_name AS name, changed_by_email AS email, count(*) AS uploads
  FROM uploads WHERE {NAMED} GROUP BY 1, 2),
resolved AS (
  SELECT i.name, i.email, a.account_id
  FROM ids i LEFT JOIN accounts a ON a.email = i.email
  WHERE {valid_address("i.email")}),
r1 AS (SELECT DISTINCT name FROM ids WHERE suffix(email, '@corp.example')),
r2 AS (SELECT DISTINCT name FROM resolved
       WHERE account_id IN (SELECT account_id FROM account_emails WHERE suffix(email, '@corp.example'))),
last_acc AS (
  SELECT name, email AS last_email, account_id FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY email DESC) AS rn FROM resolved)
  WHERE rn = 1),
verdicts AS (
  SELECT account_id, position, team,
         CASE WHEN starts_with(team, 'corp-') AND team <> 'corp-guests' THEN 'sponsor'
              WHEN team = 'not-corp' THEN 'community' END AS verdict
  FROM memberships),
first_team AS (
  SELECT account_id, team, verdict FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY position) AS rn
    FROM verdicts WHERE verdict IS NOT NULL)
  WHERE rn = 1),
r3 AS (SELECT l.name, l.account_id, f.team, f.verdict FROM last_acc l JOIN first_team f ON l.account_id = f.account_id),
staff AS (SELECT DISTINCT {strip_space("name")} AS name FROM manual_names WHERE {strip_space("name")} <> ''),
merged AS (SELECT name, list(email ORDER BY email) AS emails, CAST(sum(uploads) AS BIGINT) AS uploads
           FROM ids GROUP BY name),
people AS (
  SELECT m.name, m.emails, m.uploads,
         CASE WHEN r1.name IS NOT NULL THEN 'sponsor'
              WHEN r2.name IS NOT NULL THEN 'sponsor'
              WHEN r3.verdict IS NOT NULL THEN r3.verdict
              WHEN staff.name IS NOT NULL THEN 'sponsor' END AS affiliation,
         CASE WHEN r1.name IS NOT NULL THEN 'upload_email'
              WHEN r2.name IS NOT NULL THEN 'directory_email'
              WHEN r3.verdict IS NOT NULL THEN 'team'
              WHEN staff.name IS NOT NULL THEN 'manual' END AS reason
  FROM merged m
  LEFT JOIN r1 ON r1.name = m.name
  LEFT JOIN r2 ON r2.name = m.name
  LEFT JOIN r3 ON r3.name = m.name
  LEFT JOIN staff ON staff.name = m.name),
sponsors AS (SELECT name FROM people WHERE affiliation = 'sponsor'),
labelled AS (
  SELECT u.*, CASE WHEN s.name IS NOT NULL THEN 'sponsor' ELSE 'community' END AS affiliation
  FROM uploads u LEFT JOIN sponsors s ON u.changed_by_name = s.name
  WHERE {KEPT.replace("changed_by_email", "u.changed_by_email")})
"""

# The release calendar: a release opens when the one listed after it shipped.
CALENDAR_CTES = f"""
calendar AS (
  SELECT s.position, s.name,
         lag({whole_second_ms("s.datereleased")}) OVER (ORDER BY s.position DESC) AS opened_ms,
         {whole_second_ms("s.datereleased")} AS released_ms,
         CAST(epoch_ms(CAST(strptime(f.freeze_date, '%Y-%m-%d') AS DATE)) AS BIGINT) AS freeze_ms
  FROM release_series s LEFT JOIN freeze_dates f ON f.name = s.name)
"""
