"""The download job and its steps, from requests and listing pages to saved sections and worksheets."""
