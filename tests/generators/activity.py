"""Synthetic ratings and logs for given users and items, with the shop's typical distribution of actions and hours."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cartloom.functions.actions import BUY, CART, SEARCH, VIEW
from cartloom.sources.access_log import render_lines
from cartloom.storage.scratch import materialize

# Sampling weights for star ratings, time-of-day bands (in band order) and request fields.
STAR_MIX = {1: 10, 2: 10, 3: 25, 4: 25, 5: 30}
HOUR_BAND_MIX = (1, 6, 10, 19, 11, 11, 17, 17, 8)
ACTION_MIX = {VIEW: 0.55, SEARCH: 0.125, BUY: 0.125, CART: 0.15}
METHOD_MIX = {"GET": 0.8, "POST": 0.1, "DELETE": 0.05, "PUT": 0.05}
STATUS_MIX = {200: 0.9, 404: 0.04, 500: 0.02, 301: 0.04}

# Inclusive ranges for uniform sampling, and the mean and standard deviation of the response size.
ACTION_LOG_PREFERENCES = (1, 4)
ACCESS_LOG_PREFERENCES = (1, 5)
QUANTITIES = (1, 10)
RESPONSE_SIZE = (5000, 50)

ACCESS_PATHS = ("direct", "web_search", "social_feed", "photo_app", "portal", "etc")
SERVERS = ("web-1", "web-2", "web-3", "web-4", "web-5")
REFERRERS = ("shop.example", "finder.example", "blog.example", "pics.example")
PAGES = ("/index.html", "/item.html", "/cart.html", "/list.json")
