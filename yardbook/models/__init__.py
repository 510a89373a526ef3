"""Models of plays, games and players, fitted with Spark MLlib."""
