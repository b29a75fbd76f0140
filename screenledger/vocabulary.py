"""Literal values used by the source systems. Comparisons require an exact match."""

from typing import NamedTuple

# Inventory status and product of a screen that is in service.
INSTALLED = "Installed"
SCREEN_PRODUCT = "Waiting Room Screen"

# Suffix shared by all media player types in device management.
MEDIA_PLAYER_SUFFIX = "MediaPlayer"

# The range of regular site rankings.
LOWEST_RANKING = 1
HIGHEST_RANKING = 10


class Platform(NamedTuple):
    """A player platform's identifier in each source system."""

    feed_type: str
    sku_type: str
    enrolment_type: str


LINUX = Platform("LMP", "LINUX_MEDIA_PLAYER", "LinuxMediaPlayer")
ANDROID = Platform("AMP", "ANDROID_MEDIA_PLAYER", "AndroidMediaPlayer")
PLATFORMS = (LINUX, ANDROID)
