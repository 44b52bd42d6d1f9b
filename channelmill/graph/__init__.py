"""Channel and commenter graph analytics, using iterative joins materialized to the shared directory."""
