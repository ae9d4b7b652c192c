"""People: identities merged by exact display name, and their affiliation.

A person is an exact display name.  Four ordered rules decide whether a person
works for the sponsor:

1. some upload address ends with the sponsor suffix (case-sensitive);
2. some valid address resolves to a directory account that has a confirmed
   sponsor address;
3. the account of the person's greatest valid address (even a lookup miss)
   has, in list order, a first deciding team: a sponsor team, or the opt-out
   team which marks a known community member;
4. the name is on the hand-kept staff list.

The first rule that holds decides; otherwise the affiliation stays unknown
(NULL).  The upload log is reduced to one row per (name, address) first, so all
rules run on identity-sized tables, never on raw uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivepulse.functions import sqltext
from archivepulse.functions.columns import is_valid_address, strip_outer_space
from archivepulse.operators.filters import named_uploads
from archivepulse.policy import DEFAULT_POLICY, Policy
from archivepulse.sources.tables import Directory

REASON_UPLOAD_EMAIL = "upload_email"
REASON_DIRECTORY_EMAIL = "directory_email"
REASON_TEAM = "team"
REASON_MANUAL = "manual"
#: The rules in the order in which they decide.
RULES = (REASON_UPLOAD_EMAIL, REASON_DIRECTORY_EMAIL, REASON_TEAM, REASON_MANUAL)


def identity_counts(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept, named uploads counted per exact (name, email) pair.

    Partial aggregation runs before the shuffle, so a name holding a large share
    of all uploads arrives at its reducer as one row per map task.
    """
    return (
        named_uploads(uploads, policy)
        .groupBy(F.col("changed_by_name").alias("name"), F.col("changed_by_email").alias("email"))
        .agg(F.count(F.lit(1)).alias("uploads"))
    )


def merge_identities(identities: DataFrame) -> DataFrame:
    """One row per exact name: sorted distinct addresses and summed uploads."""
    return identities.groupBy("name").agg(
        F.array_sort(F.collect_set("email")).alias("emails"),
        F.sum("uploads").cast("bigint").alias("uploads"),
    )


def address_validation(identities: DataFrame) -> DataFrame:
    """Flags each identity's address as fit (True) or unfit for directory lookup."""
    return identities.select("name", "email", is_valid_address("email").alias("is_valid"))


def resolve_accounts(identities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Looks up every valid address; misses stay with a NULL account."""
    valid = identities.filter(is_valid_address("email")).select("name", "email")
    return valid.join(accounts.select("email", "account_id"), "email", "left").select(
        "name", "email", "account_id"
    )


def last_account(resolved: DataFrame) -> DataFrame:
    """Per person, the lookup result of the greatest valid address, even a miss."""
    last = resolved.groupBy("name").agg(F.max(F.struct("email", "account_id")).alias("last"))
    return last.select("name", F.col("last.email").alias("last_email"), F.col("last.account_id").alias("account_id"))


def team_verdict(team: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """'sponsor', 'community' or NULL for one team name."""
    sponsor = team.startswith(policy.team_prefix)
    if policy.excluded_teams:
        sponsor = sponsor & ~team.isin(list(policy.excluded_teams))
    return (
        F.when(sponsor, F.lit(policy.sponsor_label))
        .when(team == F.lit(policy.opt_out_team), F.lit(policy.community_label))
    )


def first_deciding_teams(memberships: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per account, the first team in list order that decides an affiliation."""
    decided = memberships.select(
        "account_id", "position", "team", team_verdict(F.col("team"), policy).alias("verdict")
    ).filter(F.col("verdict").isNotNull())
    first = decided.groupBy("account_id").agg(F.min(F.struct("position", "team", "verdict")).alias("first"))
    return first.select("account_id", F.col("first.team").alias("team"), F.col("first.verdict").alias("verdict"))


def sponsor_accounts(account_emails: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accounts with at least one confirmed sponsor address."""
    return (
        account_emails.filter(F.col("email").endswith(policy.sponsor_suffix))
        .select("account_id")
        .distinct()
    )


def upload_email_rule(identities: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rule 1: people with an upload address ending with the sponsor suffix."""
    return identities.filter(F.col("email").endswith(policy.sponsor_suffix)).select("name").distinct()


def directory_email_rule(
    identities: DataFrame, directory: Directory, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rule 2: people any of whose resolved accounts has a confirmed sponsor address."""
    resolved = resolve_accounts(identities, directory.accounts).filter(F.col("account_id").isNotNull())
    return (
        resolved.join(sponsor_accounts(directory.account_emails, policy), "account_id", "left_semi")
        .select("name")
        .distinct()
    )


def team_rule(identities: DataFrame, directory: Directory, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rule 3: the first deciding team of the person's last looked-up account."""
    last = last_account(resolve_accounts(identities, directory.accounts)).filter(F.col("account_id").isNotNull())
    return last.join(first_deciding_teams(directory.memberships, policy), "account_id").select(
        "name", "account_id", "team", "verdict"
    )


def manual_name_list(manual_names: DataFrame) -> DataFrame:
    """Distinct names of the hand-kept list, outer white space removed, blanks dropped."""
    cleaned = manual_names.select(strip_outer_space("name").alias("name"))
    return cleaned.filter(F.col("name") != F.lit("")).distinct()


def manual_rule(people: DataFrame, manual_names: DataFrame) -> DataFrame:
    """Rule 4: people named on the hand-kept list (exact, case-sensitive)."""
    return people.select("name").join(manual_name_list(manual_names), "name", "left_semi")


def _account_facts(directory: Directory, policy: Policy) -> DataFrame:
    """Per account: has a sponsor address, and its first deciding team (one shuffle)."""
    sponsor = directory.account_emails.select(
        "account_id",
        F.col("email").endswith(policy.sponsor_suffix).alias("sponsor_email"),
        F.lit(None).cast(T.StructType([
            T.StructField("position", T.IntegerType()),
            T.StructField("team", T.StringType()),
            T.StructField("verdict", T.StringType()),
        ])).alias("first_team"),
    )
    verdict = team_verdict(F.col("team"), policy)
    teams = directory.memberships.select(
        "account_id",
        F.lit(False).alias("sponsor_email"),
        F.when(verdict.isNotNull(), F.struct("position", "team", verdict.alias("verdict"))).alias("first_team"),
    )
    return sponsor.unionByName(teams).groupBy("account_id").agg(
        F.max("sponsor_email").alias("sponsor_email"),
        F.min("first_team").alias("first_team"),
    )


def rule_verdicts(
    identities: DataFrame,
    directory: Directory,
    manual_names: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Per person, the label each of :data:`RULES` would give on its own, or NULL.

    Plan: the directory is reduced first to one row per lookup address with
    its account's facts (a directory-sized join); the identities then take one
    left join on the address and one aggregation by name evaluates all rules
    at once.  The staff list is a small fixed list joined last.

    Only valid addresses may match: validity is part of the join condition, not
    a filter, so invalid addresses stay spread by their own value across the
    shuffle (instead of sharing one NULL key) and the identities are computed
    once rather than once per branch.
    """
    flagged = identities.withColumn("is_valid", is_valid_address("email"))
    facts = _account_facts(directory, policy)
    lookup = directory.accounts.select(F.col("email").alias("lookup_email"), "account_id").join(
        facts, "account_id", "left"
    )
    with_facts = flagged.join(
        lookup, (F.col("email") == F.col("lookup_email")) & F.col("is_valid"), "left"
    )
    sponsor = F.lit(policy.sponsor_label)
    per_person = with_facts.groupBy("name").agg(
        F.array_sort(F.collect_set("email")).alias("emails"),
        F.sum("uploads").cast("bigint").alias("uploads"),
        F.max(F.when(F.col("email").endswith(policy.sponsor_suffix), sponsor)).alias(REASON_UPLOAD_EMAIL),
        F.max(F.when(F.col("is_valid") & F.col("sponsor_email"), sponsor)).alias(REASON_DIRECTORY_EMAIL),
        F.max(
            F.when(F.col("is_valid"), F.struct("email", F.col("first_team.verdict").alias("verdict")))
        ).alias("last_valid"),
    )
    staff = manual_name_list(manual_names).select("name", sponsor.alias(REASON_MANUAL))
    return per_person.join(staff, "name", "left").select(
        "name", "emails", "uploads", REASON_UPLOAD_EMAIL, REASON_DIRECTORY_EMAIL,
        F.col("last_valid.verdict").alias(REASON_TEAM), REASON_MANUAL,
    )


def classify_identities(
    identities: DataFrame,
    directory: Directory,
    manual_names: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Runs the four rules over (name, email, uploads) identities; the first that decides counts."""
    reasons = [F.when(F.col(rule).isNotNull(), F.lit(rule)) for rule in RULES]
    return rule_verdicts(identities, directory, manual_names, policy).select(
        "name", "emails", "uploads", F.coalesce(*RULES).alias("affiliation"), F.coalesce(*reasons).alias("reason")
    )


def affiliation_rule_impact(verdicts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The affiliation figures with all rules, then with each one left out: always five rows.

    ``verdicts`` comes from :func:`rule_verdicts`, so everyone is judged once and all rows are
    counted in the same pass.
    """
    usual = F.coalesce(*RULES)

    def figures(left_out: str) -> Column:
        label = F.coalesce(*[rule for rule in RULES if rule != left_out])
        sponsor = label == F.lit(policy.sponsor_label)
        return F.struct(
            F.lit(left_out).alias("left_out"),
            F.count_if(sponsor).alias("sponsor_people"),
            F.count_if(label == F.lit(policy.community_label)).alias("community_people"),
            F.count_if(label.isNull()).alias("unknown_people"),
            F.coalesce(F.sum(F.when(sponsor, F.col("uploads"))), F.lit(0)).cast("bigint").alias("sponsor_uploads"),
            F.count_if(~label.eqNullSafe(usual)).alias("changed_people"),
        )

    rows = verdicts.agg(F.array(*[figures(rule) for rule in ("none", *RULES)]).alias("rows"))
    return rows.select(F.inline("rows"))


def classify_people(
    uploads: DataFrame,
    directory: Directory,
    manual_names: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The people table: name, emails, uploads, affiliation (NULL if unknown), reason."""
    return classify_identities(identity_counts(uploads, policy), directory, manual_names, policy)


def affiliation_summary(people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: numbers of sponsor, known community and unknown people (zeros kept)."""
    aff = F.col("affiliation")
    return people.agg(
        F.count_if(aff == F.lit(policy.sponsor_label)).alias("sponsor_people"),
        F.count_if(aff == F.lit(policy.community_label)).alias("community_people"),
        F.count_if(aff.isNull()).alias("unknown_people"),
    )


def two_label(people: DataFrame, policy: Policy = DEFAULT_POLICY) -> Column:
    """Sponsor stays sponsor; known community and unknown both become community."""
    return F.when(F.col("affiliation") == F.lit(policy.sponsor_label), F.lit(policy.sponsor_label)).otherwise(
        F.lit(policy.community_label)
    )


def affiliation_table(people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The two-label dimension keyed by name; fails if a name appears twice."""
    dim = people.select("name", two_label(people, policy).alias("affiliation"))
    return require_unique(dim, ["name"], "affiliation dimension holds a name twice")


def require_unique(df: DataFrame, keys: list[str], message: str) -> DataFrame:
    """Fails the job when rows share a key; otherwise returns the rows unchanged.

    The count runs as a window per key, a shuffle on the key itself; the key
    being unique, no window partition is larger than a few rows.
    """
    from pyspark.sql import Window

    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    checked = counted.filter(
        F.when(F.col("_key_rows") == F.lit(1), F.lit(True)).otherwise(F.raise_error(F.lit(message)))
    )
    return checked.drop("_key_rows")


def affiliation_groups(people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Two rows, sponsor and community, each with the sorted names of its people.

    The name lists hold every person, so they grow with the people table; they
    exist for the report's list format.  Both labels are present even if empty.
    """
    labelled = people.select("name", two_label(people, policy).alias("affiliation"))
    lists = labelled.groupBy("affiliation").agg(F.array_sort(F.collect_list("name")).alias("names"))
    labels = people.sparkSession.createDataFrame(
        [(policy.sponsor_label,), (policy.community_label,)], "affiliation string"
    )
    return labels.join(lists, "affiliation", "left").select(
        "affiliation", F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("names")
    )


def leaderboard_line(policy: Policy = DEFAULT_POLICY) -> Column:
    """'% 5d  FF  name': count right-aligned in five, a two-character flag, the name."""
    aff = F.col("affiliation")
    flag = (
        F.when(aff == F.lit(policy.sponsor_label), F.lit(" C"))
        .when(aff == F.lit(policy.community_label), F.lit("!C"))
        .otherwise(F.lit("  "))
    )
    return F.format_string("%5d  %s  %s", F.col("uploads"), flag, F.col("name"))


# Reference SQL (DuckDB) for the people jobs; see sqltext.PEOPLE_CTES for the rules.
IDENTITY_COUNTS_SQL = f"""
SELECT changed_by_name AS name, changed_by_email AS email, count(*) AS uploads
FROM uploads WHERE {sqltext.NAMED} GROUP BY 1, 2
"""
MERGED_PEOPLE_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name, emails, uploads FROM merged"
ADDRESS_VALIDATION_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name, email, {sqltext.valid_address('email')} AS is_valid FROM ids"
ACCOUNT_RESOLUTION_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name, email, account_id FROM resolved"
LAST_ACCOUNT_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name, last_email, account_id FROM last_acc"
UPLOAD_EMAIL_RULE_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name FROM r1"
DIRECTORY_EMAIL_RULE_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name FROM r2"
TEAM_RULE_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name, account_id, team, verdict FROM r3"
MANUAL_NAME_LIST_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name FROM staff"
MANUAL_RULE_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT m.name FROM merged m JOIN staff s ON s.name = m.name"
PEOPLE_CLASSIFICATION_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name, emails, uploads, affiliation, reason FROM people"
AFFILIATION_SUMMARY_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT count(*) FILTER (WHERE affiliation = 'sponsor') AS sponsor_people,
       count(*) FILTER (WHERE affiliation = 'community') AS community_people,
       count(*) FILTER (WHERE affiliation IS NULL) AS unknown_people
FROM people
"""
AFFILIATION_GROUPS_SQL = f"""
WITH {sqltext.PEOPLE_CTES},
two AS (SELECT name, CASE WHEN affiliation = 'sponsor' THEN 'sponsor' ELSE 'community' END AS affiliation FROM people)
SELECT l.affiliation, coalesce(list(t.name ORDER BY t.name) FILTER (WHERE t.name IS NOT NULL), []) AS names
FROM (VALUES ('sponsor'), ('community')) AS l(affiliation) LEFT JOIN two t ON t.affiliation = l.affiliation
GROUP BY 1
"""
AFFILIATION_TABLE_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT name, CASE WHEN affiliation = 'sponsor' THEN 'sponsor' ELSE 'community' END AS affiliation FROM people
"""
PEOPLE_RANKING_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT CAST(row_number() OVER (ORDER BY uploads DESC, name) AS INTEGER) AS rank, name, uploads, affiliation FROM people
"""
LEADERBOARD_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT CAST(row_number() OVER (ORDER BY uploads DESC, name) AS INTEGER) AS rank, name,
       lpad(CAST(uploads AS VARCHAR), CAST(greatest(5, length(CAST(uploads AS VARCHAR))) AS INTEGER), ' ') || '  ' ||
       CASE affiliation WHEN 'sponsor' THEN ' C' WHEN 'community' THEN '!C' ELSE '  ' END || '  ' || name AS line
FROM people
"""
PEOPLE_JSON_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name, emails, uploads, affiliation FROM people"
AFFILIATION_RULE_IMPACT_SQL = f"""
WITH {sqltext.PEOPLE_CTES},
cases AS (
  SELECT v.left_out, p.uploads, p.affiliation AS usual,
         CASE WHEN r1.name IS NOT NULL AND left_out <> 'upload_email' THEN 'sponsor'
              WHEN r2.name IS NOT NULL AND left_out <> 'directory_email' THEN 'sponsor'
              WHEN r3.verdict IS NOT NULL AND left_out <> 'team' THEN r3.verdict
              WHEN staff.name IS NOT NULL AND left_out <> 'manual' THEN 'sponsor' END AS affiliation
  FROM people p
  CROSS JOIN (VALUES ('none'), ('upload_email'), ('directory_email'), ('team'), ('manual')) AS v(left_out)
  LEFT JOIN r1 ON r1.name = p.name LEFT JOIN r2 ON r2.name = p.name
  LEFT JOIN r3 ON r3.name = p.name LEFT JOIN staff ON staff.name = p.name)
SELECT left_out, count(*) FILTER (WHERE affiliation = 'sponsor') AS sponsor_people,
       count(*) FILTER (WHERE affiliation = 'community') AS community_people,
       count(*) FILTER (WHERE affiliation IS NULL) AS unknown_people,
       CAST(coalesce(sum(uploads) FILTER (WHERE affiliation = 'sponsor'), 0) AS BIGINT) AS sponsor_uploads,
       count(*) FILTER (WHERE affiliation IS DISTINCT FROM usual) AS changed_people
FROM cases GROUP BY 1
"""
