"""Default dates, seasons and limits. Jobs take the dates and seasons as arguments."""

from datetime import date

AS_OF = date(2026, 6, 30)
CURRENT_SEASON = 2026
INGESTED_SEASONS = 3
EVALUATION_SEASONS = (2024, 2025)

# Sample weights for training rows from the current season, the previous season, and so on.
RECENT_SEASON_WEIGHTS = (2.0, 0.5, 0.2)
OTHER_SEASON_WEIGHT = 0.1

# Prior weight, in rows, for shrinking a team, event or driver mean toward the global mean.
SMOOTHING = 20

# A lap is representative if its time is below this percentage of the session's fastest lap.
QUICK_LAP_PERCENT = 107

# Upper bounds for physically plausible values.
MAX_SPEED_KMH = 380
MAX_GRID_POSITION = 25

PODIUM_PLACES = 3
