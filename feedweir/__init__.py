"""Feedweir turns polled JSON feeds of social-media posts into tables and reports, on Spark.

    API responses -> staged files -> raw documents -> users + posts -> reports

The README describes the packages and the CLI.
"""

__version__ = "0.2.0"
