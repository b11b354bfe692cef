"""Reports for the bid team and its analysts. ``tenders`` always contains one document per tender."""
