"""Star schema for listening activity: a songplay fact table with song, artist, user and time dimensions."""
