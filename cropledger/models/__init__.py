"""Statistical and machine learning models built on the panel and the saved sections."""
