"""Jobs that train models on the archive to forecast or extend the leaderboards."""
