"""User-agent rules: browser, version, operating system, model and device type.

A small ordered rule set evaluated as column expressions (no parsing
library): the first matching rule of each list wins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# (browser name, pattern that identifies it, pattern whose group 1 is the version)
BROWSER_RULES = [
    ("Edge", r"Edg(e|A|iOS)?/", r"Edg(?:e|A|iOS)?/([0-9][0-9.]*)"),
    ("Opera", r"(OPR|Opera)/", r"(?:OPR|Opera)/([0-9][0-9.]*)"),
    ("Samsung Internet", r"SamsungBrowser/", r"SamsungBrowser/([0-9][0-9.]*)"),
    ("Firefox", r"(Firefox|FxiOS)/", r"(?:Firefox|FxiOS)/([0-9][0-9.]*)"),
    ("Chrome", r"(Chrome|CriOS)/", r"(?:Chrome|CriOS)/([0-9][0-9.]*)"),
    ("Safari", r"Version/[0-9.]+.*Safari/", r"Version/([0-9][0-9.]*)"),
    ("Internet Explorer", r"(MSIE |Trident/)", r"(?:MSIE |rv:)([0-9][0-9.]*)"),
]

# (operating system, pattern, pattern whose group 1 is the version with '_' or '.')
OS_RULES = [
    ("Windows", r"Windows NT", r"Windows NT ([0-9][0-9.]*)"),
    ("iOS", r"(iPhone|iPad|iPod).*OS [0-9]", r"OS ([0-9][0-9_]*) like Mac OS X"),
    ("Android", r"Android", r"Android ([0-9][0-9.]*)"),
    ("Mac OS X", r"Mac OS X", r"Mac OS X ([0-9][0-9_.]*)"),
    ("ChromeOS", r"CrOS", r"CrOS [^ ]+ ([0-9][0-9.]*)"),
    ("Linux", r"Linux", None),
]

MOBILE_PATTERN = r"(?i)(Mobile|iPhone|iPod|iPad|Android|BlackBerry|Opera Mini|IEMobile|Windows Phone)"
BOT_PATTERN = (r"(?i)(bot|crawl|spider|slurp|headless|curl/|wget/|python-requests|"
               r"facebookexternalhit|monitor)")
BOT_NAME_PATTERN = r"(?i)([A-Za-z][A-Za-z0-9_-]*(?:bot|crawler|spider))/([0-9][0-9.]*)"

# Windows NT kernel versions and their marketing names.
WINDOWS_VERSIONS = {"10.0": "10", "6.3": "8.1", "6.2": "8", "6.1": "7", "6.0": "Vista",
                    "5.1": "XP"}


def _first(rules, ua: Column, pick) -> Column:
    expr = None
    for rule in rules:
        cond = ua.rlike(rule[1])
        value = pick(rule)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(""))


def device_fields(user_agent: Column) -> Column:
    """Struct of ua_browser, ua_browser_version, ua_os, ua_os_version, ua_device, ua_device_type."""
    ua = F.coalesce(user_agent, F.lit(""))
    bot_name = F.regexp_extract(ua, BOT_NAME_PATTERN, 1)
    bot_version = F.regexp_extract(ua, BOT_NAME_PATTERN, 2)
    browser = _first(BROWSER_RULES, ua, lambda r: F.lit(r[0]))
    browser = F.when(bot_name != "", bot_name).otherwise(browser)
    version = _first(BROWSER_RULES, ua, lambda r: F.regexp_extract(ua, r[2], 1))
    version = F.when(bot_name != "", bot_version).otherwise(version)
    os_name = _first(OS_RULES, ua, lambda r: F.lit(r[0]))
    os_version = _first(OS_RULES, ua,
                        lambda r: F.regexp_replace(F.regexp_extract(ua, r[2], 1), "_", ".")
                        if r[2] else F.lit(""))
    windows = F.from_json(F.lit(json.dumps(WINDOWS_VERSIONS)), "map<string,string>")
    os_version = F.when(os_name == "Windows",
                        F.coalesce(F.try_element_at(windows, os_version), os_version)).otherwise(os_version)
    model = (F.when(ua.rlike("iPhone"), F.lit("iPhone"))
             .when(ua.rlike("iPad"), F.lit("iPad"))
             .when(ua.rlike(r"Android [0-9.]+; [^;)]+\)"),
                   F.trim(F.regexp_extract(ua, r"Android [0-9.]+; ([^;)]+)\)", 1)))
             .otherwise(F.lit("")))
    device_type = (F.when(ua == "", F.lit(""))
                   .when(ua.rlike(MOBILE_PATTERN), F.lit("mobile"))
                   .when(ua.rlike(BOT_PATTERN), F.lit("bot"))
                   .otherwise(F.lit("desktop")))
    return F.struct(browser.alias("ua_browser"), version.alias("ua_browser_version"),
                    os_name.alias("ua_os"), os_version.alias("ua_os_version"),
                    model.alias("ua_device"), device_type.alias("ua_device_type"))
