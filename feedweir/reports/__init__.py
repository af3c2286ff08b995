"""Reports on users, posts and deliveries, including the dashboard."""
