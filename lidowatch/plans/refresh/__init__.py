"""The daily refresh job and the documents it publishes."""
