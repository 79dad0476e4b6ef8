"""Financial statements of listed companies."""
