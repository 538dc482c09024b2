"""Documented vocabularies of the clickstream and the catalog, in their documented order."""

# Event types a clickstream row may carry.
EVENT_TYPES = ["view", "add_to_cart", "purchase", "search", "wishlist", "share", "direct"]

# Devices an event may come from.
DEVICES = ["desktop", "mobile", "tablet"]

# Traffic sources an event may be referred by.
REFERRERS = [
    "direct", "google", "facebook", "instagram", "email", "affiliate", "newsletter",
    "tiktok", "youtube", "partner", "bing", "x", "reddit",
]

# Product categories of the catalog.
CATEGORIES = [
    "electronics", "fashion", "beauty", "home", "sports", "toys", "books", "grocery",
    "automotive", "garden", "health", "pets", "office", "gaming", "music", "travel",
    "baby", "luxury", "outdoor", "fitness",
]

# The three funnel stages, in funnel order.
FUNNEL_STAGES = ["view", "add_to_cart", "purchase"]
