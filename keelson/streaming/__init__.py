"""Stream jobs: the change-feed, quota and routing jobs run continuously over arriving files."""
