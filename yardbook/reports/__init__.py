"""Analytical reports built from the warehouse and the feeds: game logs, leaderboards, standings and ratings."""
