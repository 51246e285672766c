"""Models trained on job postings: salary, seniority, tags, posting volume and job families."""
