"""Policy values that decide which uploads count and how people are labelled."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Site-specific constants, kept out of the operators.

    The defaults describe the archive this library is configured for: three
    automation addresses whose uploads are not people's work, the sponsor's mail
    domain and team naming, and the loader run that marks a fresh upload log.
    """

    # Automation accounts whose uploads are left out of every count.
    bot_emails: tuple[str, ...] = ("bot0@example.org", "bot1@example.org", "bot2@example.org")
    # The closed set of archive components, in report order.
    components: tuple[str, ...] = ("main", "universe", "multiverse", "restricted", "N/A")
    # An address ending with this suffix belongs to the sponsoring company.
    sponsor_suffix: str = "@corp.example"
    # Teams starting with this prefix are sponsor teams ...
    team_prefix: str = "corp-"
    # ... except these, which decide nothing.
    excluded_teams: tuple[str, ...] = ("corp-guests",)
    # Membership in this team marks a known community member.
    opt_out_team: str = "not-corp"
    sponsor_label: str = "sponsor"
    community_label: str = "community"
    # A (release, uploader) pair is ranked only with at least this many uploads.
    min_uploads: int = 10
    # Size of each release's leaderboard.
    top_k: int = 50
    # The load-log run that refreshes the upload history.
    load_source: str = "upload-history"
    load_command: str = "run"


DEFAULT_POLICY = Policy()
