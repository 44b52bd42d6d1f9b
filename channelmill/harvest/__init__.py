"""Transform raw API responses into flat records and lake documents. A harvest is a single crawl of a channel."""
