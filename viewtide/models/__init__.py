"""Statistical models of audiences, streamers and games."""
