"""Default subscriptions, topics and trigger intervals for the built-in queries and the CLI."""

from tagtide.operators.matching import BoundingBox, Subscription

DASHBOARD_SUBSCRIPTION = Subscription(keywords=("vaccine",), languages=("en",))
FULL_TEXT_SUBSCRIPTION = Subscription(keywords=("penguin",), languages=("en",))
UNFILTERED_SUBSCRIPTION = Subscription(keywords=None, languages=())

# The area south of San Francisco.
BAY_AREA = BoundingBox(west=-122.75, south=36.8, east=-121.75, north=37.8)

RAW_TOPIC = "raw_feed"
DASHBOARD_TOPIC = "dashboard"
TEXT_TOPIC = "clean_text"
RANKING_TOPIC = "ranking"

DASHBOARD_INTERVAL = "10 seconds"
RANKING_INTERVAL = "60 seconds"
