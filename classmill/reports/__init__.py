"""Layouts that render result rows as ordered text fragments for CSV, HTML, Markdown and notebook files."""
