"""archivepulse: contributor-activity analytics for a distribution archive's upload log.

The library turns a package-upload log, a release list, a people directory and a
hand-kept staff list into weekly activity series, affiliation labels, release
calendars and uploader rankings.  Every job is a chain of Spark DataFrame
operations; policy values (automation addresses, sponsor domain, team names) are
parameters collected in :class:`archivepulse.policy.Policy`.
"""

from archivepulse.policy import Policy

__all__ = ["Policy"]
