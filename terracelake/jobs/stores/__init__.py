"""Store locations from crawled pages of retail chains."""
