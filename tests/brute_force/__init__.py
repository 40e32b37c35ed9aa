"""Naive single-process, standard-library reference implementations of the jobs with no plain SQL equivalent."""

from tests.brute_force.enrollment import Enrollment
from tests.brute_force.histories import Histories
from tests.brute_force.listings import Listings
from tests.brute_force.notebooks import Notebooks
from tests.brute_force.reviews import Reviews


class ExpectedResults(Enrollment, Histories, Listings, Notebooks, Reviews):
    """Expected output rows for each job, exposed as an attribute named after the job."""

    @property
    def rejected_inputs(self):
        reasons = [
            *(
                ("listing", page.listing_id, "", self.listing_problem(page))
                for page in self.table("listing_pages")
            ),
            *(
                ("notebook", aid, f"{login}/{path}", reason)
                for (aid, login, path), reason in self.unreadable.items()
            ),
            *(
                ("roster", file.file_id, "", "columns")
                for file in self.files("roster")
                if self.roster(file) is None
            ),
            *(
                ("sites", file.file_id, "", "columns")
                for file in self.files("sites")
                if self.url_column(file) is None
            ),
            *(
                ("survey", survey, "", "columns")
                for survey, rows in self.export_tables.items()
                if rows is None
            ),
            *(
                ("enrollment", page.page_id, "", self.page_problem(page))
                for page in self.class_lists
            ),
        ]
        return [
            dict(zip(["source", "input_id", "item", "reason"], row))
            for row in reasons
            if row[3]
        ]
