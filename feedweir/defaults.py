"""Default values for job parameters."""

from datetime import timedelta

# How often feeds are polled, files are loaded and documents are synced.
INTERVAL = timedelta(minutes=5)

# Time-travel retention period for the users and posts tables.
RETENTION = timedelta(days=90)

# Procedure name recorded in the run log for sync runs.
SYNC_PROCEDURE = "sync_posts"
