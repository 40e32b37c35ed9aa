"""Statistical models of students, exercises and peer ratings."""
