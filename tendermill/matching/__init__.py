"""Entity resolution for buyers, tenders and products. ``tenders`` holds one document per tender."""
