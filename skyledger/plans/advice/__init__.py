"""Weather advisories for commuters, farmers and visitors."""
