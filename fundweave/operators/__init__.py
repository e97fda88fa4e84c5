"""DataFrame-to-DataFrame operators: staging, giving, campaigns, skills, checks, merges."""
